-- uses: judged_lines
WITH records AS (
    SELECT line_id, document ->> 'person' AS customer_id, document ->> 'event' AS event,
           TRY_CAST(document ->> 'time' AS BIGINT) AS time,
           json_extract(document, '$.value.*')[1] ->> '$' AS payload
    FROM judged_lines
    WHERE feed = 'events' AND accepted
)
SELECT line_id, customer_id, event, time,
       CASE WHEN event IN ('offer received', 'offer viewed', 'offer completed')
            THEN payload END AS offer_id,
       CASE WHEN event = 'transaction'
                 AND regexp_full_match(payload, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN TRY_CAST(payload AS DOUBLE) END AS transaction_amount
FROM records
