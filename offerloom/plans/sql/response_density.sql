-- uses: split_customers, offer_event_counts, offer_ratios, receipt_gaps
WITH train AS (
    FROM split_customers JOIN offer_event_counts USING (customer_id) WHERE split = 'train'
), responses AS (
    SELECT 'avg_offer_received_freq' AS feature, avg_offer_received_freq AS value
    FROM train JOIN receipt_gaps USING (customer_id)
    WHERE num_offer_received > 0
    UNION ALL
    SELECT 'info_view_rate', info_view_rate
    FROM train JOIN offer_ratios USING (customer_id)
    WHERE num_info_offer_received > 0
), points AS (
    SELECT feature, min(value) + unnest(range(101)) * (max(value) - min(value)) / 100 AS x,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM responses
    GROUP BY feature
    HAVING min(value) < max(value)
), densities AS (
    SELECT feature, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM points JOIN responses USING (feature)
    GROUP BY ALL
)
SELECT feature, x, bandwidth, if(density < 1e-12, 0, density) AS density FROM densities
