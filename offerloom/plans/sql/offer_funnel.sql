-- uses: offer_stage_totals
SELECT reward, channels, difficulty, trunc(duration * 24)::INT AS duration, offer_type,
       id AS offer_id, offer_viewed / offer_received AS viewed_rate,
       offer_completed / offer_received AS completion_rate,
       transaction_cnt / greatest(customer_cnt, 1) AS avg_transactions_per_customer,
       transaction_amount / greatest(customer_cnt, 1) AS avg_spend_per_customer
FROM offers LEFT JOIN offer_stage_totals t ON t.offer_id = id AND offer_received > 0
