SELECT offer_type_v2,
       row_number() OVER (PARTITION BY offer_type_v2
                          ORDER BY max(y_max_pred_proba) DESC, customer_id)::INT AS "position",
       customer_id, max(y_max_pred_proba) AS pred_proba
FROM prediction_log
WHERE y_predict = 1
GROUP BY offer_type_v2, customer_id
QUALIFY "position" <= 100
