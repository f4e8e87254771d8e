-- uses: distinct_receipts, distinct_completions, purchases
SELECT r.customer_id, r.offer_id, r.time AS offer_received_time,
       (c.time IS NOT NULL)::INT AS offer_completed, coalesce(c.time, -1) AS offer_completed_time
FROM distinct_receipts r
LEFT JOIN (FROM distinct_completions SEMI JOIN purchases USING (customer_id, time)) c
       ON c.customer_id = r.customer_id AND c.offer_id = r.offer_id AND c.received = r.time
