-- uses: member_mart
SELECT customer_id, coalesce(sum(reward), 0)::DOUBLE AS total_reward_amount,
       round_even(total_reward_amount
                  / greatest(count(DISTINCT transaction_id) FILTER (offer_completed = 1), 1)
                  * 100, 0) / 100 AS avg_reward_per_oc_transaction
FROM member_mart
GROUP BY customer_id
