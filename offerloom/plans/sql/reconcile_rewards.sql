-- uses: receipt_journeys, valid_events, distinct_completions, expand_offers
WITH spending AS (
    SELECT j.customer_id, j.offer_id, offer_received_time, e.time, difficulty,
           sum(e.amount) OVER (PARTITION BY j.customer_id, j.offer_id, offer_received_time
                               ORDER BY e.time) AS spent
    FROM receipt_journeys j JOIN expand_offers USING (offer_id)
    JOIN valid_events e ON e.customer_id = j.customer_id AND e.event = 'transaction'
                       AND e.time BETWEEN offer_received_time AND window_end
), due AS (
    SELECT customer_id, offer_id, offer_received_time, min(time) AS due_time
    FROM spending WHERE spent >= difficulty GROUP BY ALL
), judged AS (
    SELECT customer_id, offer_id, offer_received_time,
           first_completed_time AS offer_completed_time, coalesce(due_time, -1) AS due_time,
           CASE WHEN due.due_time IS NULL AND first_completed_time = -1 THEN 'not_reached'
                WHEN first_completed_time = -1 THEN 'unpaid'
                WHEN due.due_time IS NULL THEN 'unearned'
                WHEN first_completed_time < due.due_time THEN 'early'
                WHEN first_completed_time > due.due_time THEN 'late'
                ELSE 'on_time' END AS status
    FROM receipt_journeys LEFT JOIN due USING (customer_id, offer_id, offer_received_time)
    UNION ALL
    SELECT customer_id, offer_id, -1, time, -1, 'unmatched'
    FROM (SELECT customer_id, offer_id, time FROM distinct_completions
          EXCEPT SELECT customer_id, offer_id, first_completed_time FROM receipt_journeys)
)
SELECT judged.*,
       reward::BIGINT * ((status = 'unpaid')::INT - (status IN ('unearned', 'unmatched'))::INT)
           AS reward_owed
FROM judged JOIN expand_offers USING (offer_id)
WHERE offer_type <> 'informational'
