-- uses: valid_events
SELECT customer_id, offer_id, time AS offer_viewed_time, 1 AS offer_viewed
FROM valid_events
WHERE event = 'offer viewed'
