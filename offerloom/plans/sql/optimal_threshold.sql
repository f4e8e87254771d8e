-- uses: roc_curve
WITH points AS (
    SELECT *, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY offer_type_v2)) AS f1 FROM roc_curve
)
SELECT offer_type_v2, threshold AS optimal_decision_threshold, f1 AS optimal_f1_score,
       tp / (tp + fp) AS optimal_precision, coalesce(tpr, 0) AS optimal_recall
FROM points
QUALIFY row_number() OVER (PARTITION BY offer_type_v2 ORDER BY f1 DESC, threshold) = 1
