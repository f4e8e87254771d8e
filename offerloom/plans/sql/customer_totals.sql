-- uses: valid_events
SELECT customer_id, count(*) FILTER (event = 'offer received') AS num_offer_received,
       count(*) FILTER (event = 'offer viewed') AS num_offer_viewed,
       count(*) FILTER (event = 'offer completed') AS num_completion_events,
       count(amount) AS transaction_cnt, coalesce(sum(amount), 0)::DOUBLE AS total_spend,
       min(time) FILTER (event = 'transaction') AS first_transaction_time,
       max(time) FILTER (event = 'transaction') AS last_transaction_time
FROM valid_events
GROUP BY customer_id
