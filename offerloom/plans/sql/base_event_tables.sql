-- uses: valid_events, purchases
SELECT customer_id, 'transaction' AS event, time, NULL::VARCHAR AS offer_id,
       amount::DOUBLE AS transaction_amount, transaction_id
FROM purchases
UNION ALL
SELECT customer_id, event, time, offer_id, NULL, NULL FROM valid_events WHERE event <> 'transaction'
