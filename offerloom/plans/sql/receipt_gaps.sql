-- uses: valid_events
WITH gaps AS (
    SELECT customer_id AS id, time,
           time - lag(time) OVER (PARTITION BY customer_id ORDER BY time) AS gap
    FROM valid_events
    WHERE event = 'offer received'
)
SELECT id AS customer_id, coalesce(avg(gap), min(time), 0)::DOUBLE AS avg_offer_received_freq
FROM profiles LEFT JOIN gaps USING (id)
GROUP BY id
