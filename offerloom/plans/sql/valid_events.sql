-- The events that pass validation, with their payload typed.
SELECT person AS customer_id, event, time, payload, batch_no,
       CASE WHEN event <> 'transaction' THEN payload END AS offer_id,
       CASE WHEN event = 'transaction' THEN TRY_CAST(payload AS DECIMAL(18, 2)) END AS amount
FROM (SELECT *, map_values(value)[1] AS payload FROM campaign_events)
WHERE person IS NOT NULL AND payload IS NOT NULL AND time >= 0
  AND (event IN ('offer received', 'offer viewed', 'offer completed')
       OR event = 'transaction' AND regexp_full_match(payload, '[0-9]{1,9}(\.[0-9]{1,2})?'))
