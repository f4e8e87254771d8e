-- uses: valid_events
SELECT channel, count(*) FILTER (event = 'offer received') AS receipts,
       count(*) FILTER (event = 'offer viewed') AS views,
       count(*) FILTER (event = 'offer completed') AS completions,
       coalesce(views / nullif(receipts, 0), 0) AS viewed_rate,
       coalesce(count(*) FILTER (event = 'offer completed' AND redeemable)
                / nullif(count(*) FILTER (event = 'offer received' AND redeemable), 0), 0)
           AS completion_rate
FROM (SELECT DISTINCT id, offer_type <> 'informational' AS redeemable, unnest(channels) AS channel
      FROM offers)
LEFT JOIN valid_events ON offer_id = id
WHERE channel IS NOT NULL
GROUP BY channel
