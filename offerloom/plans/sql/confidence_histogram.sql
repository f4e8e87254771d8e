WITH ranged AS (
    SELECT offer_type_v2, y_max_pred_proba AS x, min(x) OVER whole AS lo, max(x) OVER whole AS hi
    FROM prediction_log
    WHERE y_predict = 1
    WINDOW whole AS (PARTITION BY offer_type_v2)
)
SELECT offer_type_v2, bin, lo + bin * (hi - lo) / 10 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_high, count(*) AS n_rows
FROM (SELECT *, if(hi = lo, 0, least(floor(10 * (x - lo) / (hi - lo)), 9))::INT AS bin FROM ranged)
GROUP BY ALL
