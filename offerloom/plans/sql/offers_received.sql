-- uses: valid_events
SELECT customer_id, offer_id, time AS offer_received_time, 1 AS offer_received
FROM valid_events
WHERE event = 'offer received'
