-- uses: valid_events
WITH typed AS (
    SELECT p.id AS customer_id, replace(event, 'offer ', '') AS stage, offer_type AS kind
    FROM profiles p
    LEFT JOIN valid_events e ON e.customer_id = p.id
    LEFT JOIN offers o ON o.id = e.offer_id
)
SELECT customer_id,
       count(*) FILTER (stage = 'received') AS num_offer_received,
       count(*) FILTER (stage = 'received' AND kind = 'bogo') AS num_bogo_offer_received,
       count(*) FILTER (stage = 'received' AND kind = 'informational') AS num_info_offer_received,
       count(*) FILTER (stage = 'received' AND kind = 'discount') AS num_discount_offer_received,
       count(*) FILTER (stage = 'viewed') AS num_offer_viewed,
       count(*) FILTER (stage = 'viewed' AND kind = 'bogo') AS num_bogo_offer_viewed,
       count(*) FILTER (stage = 'viewed' AND kind = 'informational') AS num_info_offer_viewed,
       count(*) FILTER (stage = 'viewed' AND kind = 'discount') AS num_discount_offer_viewed,
       count(*) FILTER (stage = 'completed' AND kind = 'bogo') AS num_bogo_offer_completed,
       count(*) FILTER (stage = 'completed' AND kind = 'informational') AS num_info_offer_completed,
       count(*) FILTER (stage = 'completed' AND kind = 'discount') AS num_discount_offer_completed
FROM typed
GROUP BY customer_id
