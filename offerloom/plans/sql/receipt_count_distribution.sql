-- uses: valid_events
SELECT num_offers_received, count(*) AS customer_count
FROM (SELECT count(*) AS num_offers_received FROM valid_events
      WHERE event = 'offer received' GROUP BY customer_id)
GROUP BY num_offers_received
