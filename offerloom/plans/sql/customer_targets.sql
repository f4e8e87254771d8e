-- uses: split_customers, offer_ratios, customer_spend
SELECT customer_id, split,
       (offer_view_rate >= 0.5 AND offer_completion_rate >= 0.5)::INT AS engaged,
       transaction_aos, coalesce(ln(nullif(transaction_aos, 0)), 0) AS log_transaction_aos
FROM split_customers JOIN offer_ratios USING (customer_id) JOIN customer_spend USING (customer_id)
