-- uses: partitioned_predictions, optimal_threshold, best_offer
WITH tuned AS (
    SELECT customer_id, offer_type_v2 AS tuned_offer, y_positive_pred_proba AS tuned_score
    FROM partitioned_predictions
    JOIN model_specs USING (offer_type_v2)
    JOIN optimal_threshold USING (offer_type_v2)
    WHERE y_positive_pred_proba >= optimal_decision_threshold
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY y_positive_pred_proba DESC, priority, offer_type_v2) = 1
)
SELECT customer_id, offer_type_v2 AS default_offer, tuned_offer, tuned_score,
       offer_type_v2 IS DISTINCT FROM tuned_offer AS changed
FROM (SELECT DISTINCT customer_id FROM prediction_log)
LEFT JOIN best_offer USING (customer_id)
LEFT JOIN tuned USING (customer_id)
