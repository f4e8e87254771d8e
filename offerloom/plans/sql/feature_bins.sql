-- Each train customer's equal-width bin for each encoded feature.
-- uses: feature_values
SELECT customer_id, feature, min(value) OVER whole AS lo, max(value) OVER whole AS hi,
       if(hi = lo, 0, least(floor(10 * (value - lo) / (hi - lo)), 9))::INT AS bin
FROM feature_values
WHERE split = 'train'
WINDOW whole AS (PARTITION BY feature)
