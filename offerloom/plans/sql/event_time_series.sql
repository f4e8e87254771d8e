-- uses: valid_events
SELECT time,
       if(event = 'transaction', 'transactions_completed', replace(event, 'offer ', 'offers_'))
           AS event_name,
       count(*) AS event_count
FROM valid_events
GROUP BY ALL
