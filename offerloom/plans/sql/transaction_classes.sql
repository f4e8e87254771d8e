-- uses: member_mart
WITH classed AS (
    SELECT customer_id, transaction_id, offer_completed, amount, max(difficulty) AS hardest
    FROM member_mart
    GROUP BY ALL
)
SELECT customer_id, count(*) FILTER (offer_completed = 0) AS num_transactions_no_oc,
       count(*) FILTER (offer_completed = 1 AND amount >= hardest) AS num_transactions_oc_direct,
       count(*) FILTER (offer_completed = 1 AND amount < hardest) AS num_transactions_oc_indirect,
       round_even(num_transactions_oc_direct / count(*) * 10000, 0) / 10000
           AS percent_oc_direct_transactions
FROM classed
GROUP BY customer_id
