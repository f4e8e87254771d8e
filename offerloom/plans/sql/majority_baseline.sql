-- uses: label_receipts, split_customers, expand_offers
WITH examples AS (
    SELECT offer_type_v2, split, offer_completed AS label
    FROM label_receipts JOIN split_customers USING (customer_id) JOIN expand_offers USING (offer_id)
    WHERE offer_type <> 'informational'
), majorities AS (
    SELECT offer_type_v2, (avg(label) > 0.5)::INT AS prediction
    FROM examples
    WHERE split = 'train'
    GROUP BY offer_type_v2
)
SELECT offer_type_v2, prediction,
       round_even(coalesce(avg(label) FILTER (prediction = 1), 0) * 10000, 0) / 10000
           AS baseline_precision,
       round_even(coalesce(avg(prediction) FILTER (label = 1), 0) * 10000, 0) / 10000
           AS baseline_recall,
       round_even(coalesce(2 * baseline_precision * baseline_recall
                           / nullif(baseline_precision + baseline_recall, 0), 0) * 10000, 0) / 10000
           AS baseline_f1_score,
       if(count(DISTINCT label) = 2, 0.5, 0)::DOUBLE AS baseline_roc_auc,
       round_even(avg((label = prediction)::INT) * 10000, 0) / 10000 AS baseline_accuracy
FROM examples JOIN majorities USING (offer_type_v2)
WHERE split = 'test'
GROUP BY offer_type_v2, prediction
