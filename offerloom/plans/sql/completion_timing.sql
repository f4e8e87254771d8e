-- uses: member_mart
SELECT customer_id,
       coalesce(median(duration::DOUBLE) FILTER (offer_completed = 1), 0) AS median_offer_duration,
       coalesce(avg(offer_completed_time - offer_received_time) FILTER (offer_completed = 1), 0)
           AS avg_offer_completion_time
FROM member_mart
GROUP BY customer_id
