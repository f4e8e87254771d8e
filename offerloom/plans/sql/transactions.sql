-- uses: purchases
SELECT transaction_id, customer_id, time AS transaction_time, amount::DOUBLE AS transaction_amount
FROM purchases
