-- uses: valid_events
SELECT DISTINCT customer_id, offer_id, time FROM valid_events WHERE event = 'offer received'
