-- uses: scope_values, feature_pairs
SELECT f.scope, feature, place::INT AS "position", max(pearson) AS max_abs_r,
       coalesce(max_abs_r > 0.95, false) AS dropped
FROM (SELECT DISTINCT scope, feature, place FROM scope_values) f
LEFT JOIN feature_pairs p ON p.scope = f.scope AND feature_b = feature
GROUP BY f.scope, feature, place
