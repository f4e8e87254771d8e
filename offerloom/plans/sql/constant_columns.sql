-- uses: customer_features
SELECT column_name, count(value) AS n_filled, count(DISTINCT value) = 1 AS is_constant,
       column_name = 'gender' OR column_name LIKE '%quantile%' AS is_text
FROM (SELECT COLUMNS(* EXCLUDE (split))::VARCHAR FROM customer_features WHERE split = 'train')
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
GROUP BY column_name
