-- uses: purchases
WITH samples AS (
    SELECT count(*) FILTER (completes) AS n_oc, count(*) FILTER (NOT completes) AS n_no_oc,
           avg(amount::DOUBLE) FILTER (completes) AS mean_oc,
           avg(amount::DOUBLE) FILTER (NOT completes) AS mean_no_oc,
           var_samp(amount) FILTER (completes) AS var_oc,
           var_samp(amount) FILTER (NOT completes) AS var_no_oc
    FROM purchases
)
SELECT * EXCLUDE (a, b), (mean_oc - mean_no_oc) / sqrt(nullif(a + b, 0)) AS t,
       pow(nullif(a + b, 0), 2) / (a * a / (n_oc - 1) + b * b / (n_no_oc - 1)) AS dof
FROM (SELECT *, var_oc / n_oc AS a, var_no_oc / n_no_oc AS b FROM samples)
