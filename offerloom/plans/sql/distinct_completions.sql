-- Each completion once, with the hour of the latest receipt at or before it, or -1.
-- uses: valid_events, distinct_receipts
SELECT DISTINCT customer_id, offer_id, time,
       (SELECT coalesce(max(r.time), -1) FROM distinct_receipts r
        WHERE r.customer_id = c.customer_id AND r.offer_id = c.offer_id
          AND r.time <= c.time) AS received
FROM valid_events c
WHERE event = 'offer completed'
