-- Each member's equal-frequency bin for each measure.
-- uses: member_measures, quantile_profile
WITH placed AS (
    SELECT *, (SELECT count(*) FROM quantile_profile q
               WHERE q.feature = m.feature AND q."percent" % m.width = 0
                 AND q."percent" BETWEEN 1 AND 99 AND q.value < m.value) * width AS start
    FROM (SELECT *, if(feature = 'days_registered', 10, 20) AS width FROM member_measures) m
)
SELECT m.customer_id, m.split, m.feature, m.value, low.value AS low, high.value AS high,
       CASE WHEN low.value IS NOT NULL THEN start || '-' || (start + width) || 'Q' END AS label
FROM placed m
LEFT JOIN quantile_profile low
       ON low.feature = m.feature AND low."percent" = start AND m.value IS NOT NULL
LEFT JOIN quantile_profile high
       ON high.feature = m.feature AND high."percent" = start + width AND m.value IS NOT NULL
