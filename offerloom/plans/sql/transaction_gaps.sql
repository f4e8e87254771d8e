-- uses: member_mart
SELECT customer_id, coalesce(avg(gap), 0) AS avg_hrs_bw_transactions
FROM (SELECT customer_id, transaction_time - lag(transaction_time)
             OVER (PARTITION BY customer_id ORDER BY transaction_time) AS gap
      FROM member_mart)
GROUP BY customer_id
