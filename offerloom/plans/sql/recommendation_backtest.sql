-- uses: receipt_journeys, expand_offers, best_offer
WITH receipts AS (
    SELECT j.*, o.offer_type_v2,
           CASE WHEN b.offer_type_v2 = o.offer_type_v2 THEN 'recommended'
                WHEN b.offer_type_v2 IS NULL THEN 'fallback' ELSE 'other' END AS audience,
           avg((first_completed_time <> -1)::INT) OVER (PARTITION BY o.offer_type_v2) AS key_rate
    FROM receipt_journeys j
    JOIN expand_offers o USING (offer_id)
    LEFT JOIN best_offer b USING (customer_id)
    WHERE offer_type <> 'informational' AND customer_id IN (SELECT customer_id FROM prediction_log)
)
SELECT offer_type_v2, audience, count(*) AS n_receipts, count(DISTINCT customer_id) AS n_customers,
       avg((first_viewed_time <> -1)::INT) AS view_rate,
       avg((first_completed_time <> -1)::INT) AS completion_rate,
       sum(transaction_amount) / n_customers AS avg_spend_per_customer,
       completion_rate / nullif(any_value(key_rate), 0) AS completion_lift
FROM receipts
GROUP BY offer_type_v2, audience
