-- uses: distinct_completions, distinct_views
SELECT c.customer_id, c.offer_id, c.time AS offer_completed_time, c.received AS offer_received_time,
       count(v.time)::INT AS n_view_hours, coalesce(min(v.time), -1) AS first_viewed_time
FROM distinct_completions c
LEFT JOIN distinct_views v ON v.customer_id = c.customer_id AND v.offer_id = c.offer_id
                          AND v.time BETWEEN c.received AND c.time
GROUP BY ALL
