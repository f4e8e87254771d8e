WITH judged AS (
    SELECT batch_no,
           CASE WHEN person IS NULL THEN 'missing person'
                WHEN event NOT IN ('transaction', 'offer received', 'offer viewed',
                                   'offer completed') THEN 'unknown event kind'
                WHEN time IS NULL OR time < 0 THEN 'missing or negative time'
                WHEN payload IS NULL THEN 'missing payload'
                WHEN event = 'transaction'
                     AND NOT regexp_full_match(payload, '[0-9]{1,9}(\.[0-9]{1,2})?')
                    THEN 'malformed amount' END AS reason
    FROM (SELECT *, map_values(value)[1] AS payload FROM campaign_events)
)
SELECT batch_no, reason, count(*) AS n_events FROM judged WHERE reason IS NOT NULL GROUP BY ALL
