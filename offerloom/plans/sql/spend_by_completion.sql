-- uses: member_mart
SELECT customer_id,
       coalesce(sum(amount) FILTER (offer_completed = 1), 0)::DOUBLE AS transaction_oc_amount,
       transaction_oc_amount
           / greatest(count(DISTINCT transaction_id) FILTER (offer_completed = 1), 1)
           AS transaction_aos_oc,
       coalesce(sum(amount) FILTER (offer_completed = 0), 0)::DOUBLE AS transaction_no_oc_amount,
       transaction_no_oc_amount
           / greatest(count(DISTINCT transaction_id) FILTER (offer_completed = 0), 1)
           AS transaction_aos_no_oc
FROM member_mart
GROUP BY customer_id
