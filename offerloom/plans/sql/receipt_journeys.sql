-- uses: valid_events, distinct_receipts, expand_offers
WITH windows AS (
    SELECT customer_id, offer_id, time AS offer_received_time,
           least(time + duration,
                 (SELECT min(n.time) - 1 FROM distinct_receipts n
                  WHERE n.customer_id = r.customer_id AND n.offer_id = r.offer_id
                    AND n.time > r.time)) AS window_end
    FROM distinct_receipts r JOIN expand_offers USING (offer_id)
)
SELECT w.*,
       coalesce(min(e.time) FILTER (e.event = 'offer viewed' AND e.offer_id = w.offer_id), -1)
           AS first_viewed_time,
       coalesce(min(e.time) FILTER (e.event = 'offer completed' AND e.offer_id = w.offer_id), -1)
           AS first_completed_time,
       count(e.amount) AS transaction_cnt, coalesce(sum(e.amount), 0)::DOUBLE AS transaction_amount
FROM windows w
LEFT JOIN valid_events e ON e.customer_id = w.customer_id
                        AND e.time BETWEEN w.offer_received_time AND w.window_end
GROUP BY ALL
