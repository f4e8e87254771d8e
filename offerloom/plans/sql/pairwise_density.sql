-- uses: feature_bins
WITH chosen AS (
    SELECT *, list_position(['num_offer_received', 'transaction_aos', 'transaction_amount',
                             'transaction_cnt', 'days_registered', 'income'], feature) AS place
    FROM feature_bins
    WHERE place > 0
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.bin AS bin_a, b.bin AS bin_b,
       count(*) AS n_rows
FROM chosen a JOIN chosen b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY ALL
