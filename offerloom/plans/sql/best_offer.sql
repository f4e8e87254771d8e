SELECT customer_id, offer_type_v2, y_max_pred_proba AS pred_proba
FROM prediction_log JOIN model_specs USING (offer_type_v2)
WHERE y_predict = 1
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY y_max_pred_proba DESC, priority, offer_type_v2) = 1
