-- uses: customer_features
SELECT dimension, coalesce(level, 'Missing') AS segment, count(*) AS n_customers,
       coalesce(sum(num_offer_viewed) / nullif(sum(num_offer_received), 0), 0) AS view_rate,
       coalesce(sum(num_offer_completed)
                / nullif(sum(num_offer_received) - sum(num_info_offer_received), 0), 0)
           AS completion_rate,
       coalesce(sum(transaction_amount) / nullif(sum(transaction_cnt), 0), 0) AS avg_order_size
FROM customer_features
UNPIVOT INCLUDE NULLS (level FOR dimension IN (
    gender, age_quantile_label, income_quantile_label, days_reg_quantile_label))
GROUP BY ALL
