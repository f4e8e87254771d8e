-- uses: feature_bins
SELECT feature, bin, lo + bin * (hi - lo) / 10 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_high, count(*) AS n_rows
FROM feature_bins
GROUP BY ALL
