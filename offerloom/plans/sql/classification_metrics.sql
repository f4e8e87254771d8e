-- uses: known_outcomes
WITH counts AS (
    SELECT offer_type_v2,
           count(*) FILTER (y_test = 0 AND y_predict <> 1) AS tn,
           count(*) FILTER (y_test = 0 AND y_predict = 1) AS fp,
           count(*) FILTER (y_test = 1 AND y_predict <> 1) AS fn,
           count(*) FILTER (y_test = 1 AND y_predict = 1) AS tp
    FROM known_outcomes
    GROUP BY offer_type_v2
)
SELECT offer_type_v2, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, tn, fp, fn, tp
FROM counts
