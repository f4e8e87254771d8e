-- uses: transaction_engagement
WITH pairs AS (
    SELECT transaction_id, customer_id, transaction_time, transaction_amount, offer_id,
           offer_completed, reward, difficulty, min(nullif(offer_viewed_time, -1)) AS first_view
    FROM transaction_engagement
    GROUP BY ALL
)
SELECT customer_id, transaction_time, transaction_amount,
       sum(offer_completed)::BIGINT AS n_completed, count(first_view) AS n_viewed,
       coalesce(min(first_view), -1) AS first_viewed_time, sum(reward)::BIGINT AS total_reward,
       max(difficulty) AS max_difficulty
FROM pairs
GROUP BY transaction_id, customer_id, transaction_time, transaction_amount
