-- uses: scope_values, feature_pairs
SELECT f.scope, feature, max(pearson) AS max_pearson, max(spearman) AS max_spearman,
       coalesce(max_pearson > 0.95 AND max_spearman > 0.95, false) AS dropped
FROM (SELECT DISTINCT scope, feature FROM scope_values) f
LEFT JOIN feature_pairs p ON p.scope = f.scope AND feature_b = feature
GROUP BY f.scope, feature
