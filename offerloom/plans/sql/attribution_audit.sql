-- uses: distinct_receipts, distinct_completions, purchases, expand_offers
WITH facts AS (
    SELECT c.offer_id, c.received,
           EXISTS (FROM purchases t
                   WHERE t.customer_id = c.customer_id AND t.time = c.time) AS paid,
           (SELECT count(*) FROM distinct_receipts r
            WHERE r.customer_id = c.customer_id AND r.offer_id = c.offer_id
              AND c.time BETWEEN r.time AND r.time + o.duration) AS n_open
    FROM distinct_completions c JOIN expand_offers o USING (offer_id)
)
SELECT offer_id, count(received) AS completions,
       count(*) FILTER (NOT paid) AS no_transaction,
       count(*) FILTER (paid AND received = -1) AS no_receipt,
       count(*) FILTER (paid AND received >= 0 AND n_open = 0) AS expired,
       count(*) FILTER (paid AND n_open > 1) AS ambiguous,
       count(*) FILTER (paid AND n_open = 1) AS clean,
       clean / nullif(completions, 0) AS clean_share
FROM expand_offers LEFT JOIN facts USING (offer_id)
GROUP BY offer_id
