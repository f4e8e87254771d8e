-- Positions are kept in hundredths, so that they are exact.
-- uses: member_measures
WITH sorted AS (
    SELECT feature, list(value ORDER BY value) FILTER (split = 'train' AND value IS NOT NULL) AS xs
    FROM member_measures
    GROUP BY feature
), neighbours AS (
    SELECT feature, pct, pct * (len(xs) - 1) AS place,
           xs[place // 100 + 1] AS below, xs[(place + 99) // 100 + 1] AS above
    FROM (SELECT *, unnest(range(0, 101, 10)) AS pct FROM sorted)
)
SELECT feature, pct::INT AS "percent", below + (place % 100) / 100 * (above - below) AS value
FROM neighbours
