-- uses: encode_features
SELECT customer_id, split,
       (COLUMNS(* EXCLUDE (customer_id, split))
        - avg(COLUMNS(* EXCLUDE (customer_id, split))) FILTER (split = 'train') OVER ())
       / if(count(DISTINCT COLUMNS(* EXCLUDE (customer_id, split)))
                FILTER (split = 'train') OVER () = 1,
            1, stddev_pop(COLUMNS(* EXCLUDE (customer_id, split))) FILTER (split = 'train') OVER ())
FROM encode_features
