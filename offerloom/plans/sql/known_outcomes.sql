-- The logged predictions whose outcome is known, with their probability of completion.
-- uses: partitioned_predictions
SELECT offer_type_v2, y_test, y_predict, y_positive_pred_proba AS score
FROM partitioned_predictions
WHERE y_test IN (0, 1)
