-- uses: label_receipts, expand_offers
SELECT offer_id, count(*) AS n_receipts, count(waited) AS n_completed, tolerance,
       count(*) FILTER (waited <= duration + tolerance) AS n_in_time,
       n_in_time / n_receipts AS completion_rate
FROM (SELECT offer_id,
             min(offer_completed_time - offer_received_time) FILTER (offer_completed = 1) AS waited
      FROM label_receipts
      GROUP BY customer_id, offer_id, offer_received_time)
JOIN (SELECT offer_id, duration, unnest([0, 6, 24, 72, 168]) AS tolerance FROM expand_offers)
     USING (offer_id)
GROUP BY offer_id, tolerance
