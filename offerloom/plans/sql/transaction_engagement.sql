-- uses: purchases, distinct_completions, distinct_views, expand_offers
SELECT md5(t.transaction_id || ':' || coalesce(c.offer_id, 'no-offer')) AS record_id,
       t.transaction_id, t.customer_id, t.time AS transaction_time,
       t.amount::DOUBLE AS transaction_amount,
       (c.time IS NOT NULL)::INT AS offer_completed, coalesce(c.time, -1) AS offer_completed_time,
       coalesce(c.offer_id, 'no-offer') AS offer_id,
       (coalesce(c.received, -1) >= 0)::INT AS offer_received,
       coalesce(c.received, -1) AS offer_received_time,
       (v.time IS NOT NULL)::INT AS offer_viewed, coalesce(v.time, -1) AS offer_viewed_time,
       coalesce(COLUMNS('^(reward|difficulty|duration|num_channels|ch_.*|type_.*)$'), 0) AS '\1'
FROM purchases t
LEFT JOIN distinct_completions c ON c.customer_id = t.customer_id AND c.time = t.time
LEFT JOIN distinct_views v ON v.customer_id = c.customer_id AND v.offer_id = c.offer_id
                          AND v.time BETWEEN c.received AND c.time
LEFT JOIN expand_offers o ON o.offer_id = c.offer_id
