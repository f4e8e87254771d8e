-- uses: impute_customers, member_bins, split_customers
WITH categories AS (
    SELECT customer_id, split, 'gender' AS column_name,
           if(gender = 'O', 'Missing', gender) AS category
    FROM impute_customers
    UNION ALL
    SELECT customer_id, split, replace(feature, 'registered', 'reg') || '_quantile_label', label
    FROM member_bins
    UNION ALL
    SELECT customer_id, split, 'join_month', strftime(date_registered, '%Y-%m') FROM split_customers
), vocabularies AS (
    SELECT column_name,
           coalesce(list(DISTINCT category ORDER BY category)
                        FILTER (split = 'train' AND category IS NOT NULL), []) AS levels
    FROM categories GROUP BY ALL
)
SELECT categories.*, len(levels)::INT AS n_levels, list_position(levels, category) - 1 AS code,
       [(level IS NOT DISTINCT FROM category)::INT FOR level IN levels] AS one_hot
FROM categories JOIN vocabularies USING (column_name)
