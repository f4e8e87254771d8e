-- uses: offer_stage_totals, expand_offers
SELECT offer_id, offer_type_v2, offer_received, offer_viewed, offer_completed,
       offer_viewed / nullif(offer_received, 0) AS viewed_rate,
       offer_completed / nullif(offer_received, 0) AS completion_rate
FROM offer_stage_totals JOIN expand_offers USING (offer_id)
