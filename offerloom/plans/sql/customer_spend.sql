-- uses: member_mart
SELECT customer_id, coalesce(sum(amount), 0)::DOUBLE AS transaction_amount,
       count(DISTINCT transaction_id) AS transaction_cnt,
       round_even(transaction_amount / greatest(transaction_cnt, 1) * 100, 0) / 100
           AS transaction_aos
FROM member_mart
GROUP BY customer_id
