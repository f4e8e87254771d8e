-- Each member's mart rows; one row of nulls for a member without purchases.
-- uses: transaction_engagement
SELECT p.id AS customer_id, m.* EXCLUDE (customer_id, transaction_amount),
       m.transaction_amount::DECIMAL(18, 2) AS amount
FROM profiles p LEFT JOIN transaction_engagement m ON m.customer_id = p.id
