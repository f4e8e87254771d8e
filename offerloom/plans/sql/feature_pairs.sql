-- The absolute Pearson and Spearman correlation of every two features in every scope.
-- uses: scope_values
WITH raw AS (
    SELECT a.scope, a.feature AS feature_a, b.feature AS feature_b,
           min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_vary,
           abs(corr(a.value, b.value)) AS pearson, abs(corr(a.mean_rank, b.mean_rank)) AS spearman
    FROM scope_values a JOIN scope_values b
      ON a.scope = b.scope AND a.row_id = b.row_id AND a.place < b.place
    GROUP BY ALL
)
SELECT scope, feature_a, feature_b,
       CASE WHEN both_vary THEN if(pearson < 1e-9, 0, least(pearson, 1)) END AS pearson,
       CASE WHEN both_vary THEN if(spearman < 1e-9, 0, least(spearman, 1)) END AS spearman
FROM raw
