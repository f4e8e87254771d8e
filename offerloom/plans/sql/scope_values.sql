-- One row per scope, row and feature, with the value and its mean rank within the scope.
-- uses: feature_values, training_set
WITH alike AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY list(value ORDER BY place)) AS twin
    FROM feature_values
    WHERE split = 'train'
    GROUP BY customer_id
), receipts AS (
    SELECT *, concat_ws(':', customer_id, offer_received_time, offer_completed) AS row_id
    FROM (SELECT DISTINCT offer_type_v2 AS scope, twin AS customer_id, offer_received_time,
                 offer_completed
          FROM training_set JOIN alike USING (customer_id)
          WHERE offer_type <> 'informational')
), cells AS (
    SELECT 'all' AS scope, customer_id AS row_id, feature, place, value
    FROM feature_values
    WHERE split = 'train'
    UNION ALL
    SELECT scope, row_id, 'offer_received_time', 1, offer_received_time FROM receipts
    UNION ALL
    SELECT scope, row_id, feature, place + 1, value
    FROM receipts JOIN feature_values USING (customer_id)
)
SELECT *, rank() OVER (PARTITION BY scope, feature ORDER BY value)
          + (count(*) OVER (PARTITION BY scope, feature, value) - 1) / 2 AS mean_rank
FROM cells
