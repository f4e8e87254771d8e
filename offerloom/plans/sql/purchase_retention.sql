-- uses: valid_events
WITH visits AS (
    SELECT customer_id, time, if(bool_or(event = 'offer completed'), 'oc', 'no_oc') AS segment
    FROM valid_events GROUP BY ALL HAVING bool_or(event = 'transaction')
), waits AS (
    SELECT v.segment, n.time IS NOT NULL AS returned,
           coalesce(n.time, (SELECT max(time) FROM valid_events)) - v.time AS wait_hours
    FROM visits v ASOF LEFT JOIN visits n ON n.customer_id = v.customer_id AND v.time < n.time
), steps AS (
    SELECT segment, wait_hours,
           (SELECT count(*) FROM waits o
            WHERE o.segment = w.segment AND o.wait_hours >= w.wait_hours) AS n_at_risk,
           count(*) FILTER (returned) AS n_returned, count(*) FILTER (NOT returned) AS n_censored
    FROM waits w GROUP BY segment, wait_hours
)
SELECT s.*, product(1 - e.n_returned / e.n_at_risk) AS still_away,
       nullif(product(1 - e.n_returned / e.n_at_risk), 0)
           * sqrt(sum(e.n_returned / nullif(e.n_at_risk * (e.n_at_risk - e.n_returned), 0)))
           AS std_error
FROM steps s JOIN steps e ON e.segment = s.segment AND e.wait_hours <= s.wait_hours
GROUP BY ALL
