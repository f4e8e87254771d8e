-- uses: valid_events, purchases
WITH counts AS (
    SELECT (SELECT count(*) FROM profiles) AS n_customers,
           (SELECT count(DISTINCT customer_id) FROM valid_events JOIN profiles ON id = customer_id
            WHERE event = 'offer received') AS n_recipients,
           count(DISTINCT customer_id) AS n_buyers,
           count(DISTINCT customer_id) FILTER (completes) AS n_completers,
           count(*) AS n_transactions, count(*) FILTER (completes) AS n_completing
    FROM purchases JOIN profiles ON id = customer_id
)
SELECT *, n_buyers / greatest(n_customers, 1) AS buyer_share,
       n_completers / greatest(n_buyers, 1) AS completer_share,
       n_completing / greatest(n_transactions, 1) AS completing_share
FROM counts
