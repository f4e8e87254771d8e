-- uses: feature_values
WITH sizes AS (
    SELECT feature, value,
           stddev_samp(value) OVER whole * pow(count(*) OVER whole, -0.2) AS bandwidth
    FROM feature_values
    WHERE split = 'train' AND feature LIKE 'transaction_aos%' AND value < 100
    WINDOW whole AS (PARTITION BY feature)
    QUALIFY min(value) OVER whole < max(value) OVER whole
), densities AS (
    SELECT feature, x::INT AS x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(101)) AS x FROM sizes)
    GROUP BY ALL
)
SELECT feature, x, bandwidth, if(density < 1e-12, 0, density) AS density FROM densities
