-- uses: valid_events, purchases
WITH stages AS (
    SELECT offer_id, count(*) FILTER (event = 'offer received') AS offer_received,
           count(*) FILTER (event = 'offer viewed') AS offer_viewed,
           count(*) FILTER (event = 'offer completed') AS offer_completed
    FROM valid_events
    WHERE event <> 'transaction'
    GROUP BY offer_id
), pairs AS (
    SELECT c.offer_id, t.*
    FROM valid_events c JOIN purchases t ON t.customer_id = c.customer_id AND t.time = c.time
    WHERE c.event = 'offer completed'
)
SELECT stages.*, count(DISTINCT transaction_id) AS transaction_cnt,
       count(DISTINCT customer_id) AS customer_cnt,
       coalesce(sum(amount), 0)::DOUBLE AS transaction_amount
FROM stages LEFT JOIN pairs USING (offer_id)
GROUP BY ALL
