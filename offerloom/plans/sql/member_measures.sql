-- Each member's filled age and income and their tenure, as one row per measure.
-- uses: split_customers, impute_customers
SELECT customer_id, split, 'age' AS feature, age AS value FROM impute_customers
UNION ALL
SELECT customer_id, split, 'income', income FROM impute_customers
UNION ALL
SELECT customer_id, split, 'days_registered',
       max(date_registered) FILTER (split = 'train') OVER () - date_registered
FROM split_customers
