-- uses: valid_events
SELECT time, count(*) FILTER (event = 'offer received') AS n_received,
       count(*) FILTER (event = 'offer viewed') AS n_viewed,
       count(*) FILTER (event = 'offer completed') AS n_completed,
       count(amount) AS n_transactions, coalesce(sum(amount), 0)::DOUBLE AS transaction_amount
FROM valid_events
GROUP BY time
