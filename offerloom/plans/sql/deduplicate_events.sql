-- uses: valid_events
SELECT customer_id, event, time, payload,
       count(*) AS copies, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM valid_events
GROUP BY ALL
