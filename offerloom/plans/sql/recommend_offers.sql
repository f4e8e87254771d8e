-- uses: best_offer, rank_offers
WITH drawn AS (
    SELECT customer_id,
           keys[('0x' || md5('3:' || customer_id)[:8])::BIGINT % len(keys) + 1] AS fallback
    FROM (SELECT DISTINCT customer_id,
                 (SELECT list(offer_type_v2 ORDER BY offer_type_v2) FROM rank_offers WHERE is_top)
                     AS keys
          FROM prediction_log)
)
SELECT customer_id, if(b.offer_type_v2 IS NULL, 'random', 'model') AS source,
       coalesce(b.offer_type_v2, fallback) AS offer_type_v2, b.offer_type_v2 AS model_offer,
       pred_proba
FROM drawn LEFT JOIN best_offer b USING (customer_id)
