-- The encoded features as one row per customer and feature, numbered in their order from 1.
-- uses: encode_features
SELECT customer_id, split, feature, value,
       list_position((SELECT json_keys(to_json(e)) FROM encode_features e LIMIT 1), feature) - 2
           AS place
FROM (SELECT customer_id, split, COLUMNS(* EXCLUDE (customer_id, split))::DOUBLE
      FROM encode_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, split))))
