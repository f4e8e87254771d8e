-- uses: valid_events, split_customers, expand_offers
WITH counts AS (
    SELECT split, offer_type_v2, time AS offer_received_time, count(*) AS n_receipts
    FROM valid_events JOIN split_customers USING (customer_id) JOIN expand_offers USING (offer_id)
    WHERE event = 'offer received'
    GROUP BY ALL
), totals AS (
    SELECT split, offer_type_v2, sum(n_receipts)::BIGINT AS key_total FROM counts GROUP BY ALL
)
SELECT counts.*, key_total,
       NOT EXISTS (FROM totals o
                   WHERE o.split = t.split AND o.key_total > t.key_total) AS is_largest
FROM counts JOIN totals t USING (split, offer_type_v2)
