-- uses: valid_events
SELECT customer_id, offer_id, time AS offer_completed_time, 1 AS offer_completed
FROM valid_events
WHERE event = 'offer completed'
