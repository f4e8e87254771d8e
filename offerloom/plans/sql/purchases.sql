-- Every valid transaction with its id, and whether an offer was completed in its hour.
-- uses: valid_events
SELECT md5(concat_ws(':', customer_id, time, (amount * 100)::BIGINT, batch_no,
           row_number() OVER (PARTITION BY customer_id, time, amount, batch_no))) AS transaction_id,
       customer_id, time, amount,
       EXISTS (FROM valid_events c
               WHERE c.event = 'offer completed' AND c.customer_id = t.customer_id
                 AND c.time = t.time) AS completes
FROM valid_events t
WHERE event = 'transaction'
