SELECT customer_id, offer_type_v2, y_test, y_predict, y_max_pred_proba,
       if(y_predict = 1, y_max_pred_proba, 1 - y_max_pred_proba) AS y_positive_pred_proba
FROM prediction_log
