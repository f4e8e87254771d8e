WITH filled AS (
    SELECT 'offers' AS table_name, *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM offers)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'profiles', *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM profiles)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
    UNION ALL
    SELECT 'campaign_events', *
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM campaign_events)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_null,
       n_null / greatest(n_rows, 1) AS null_share
FROM filled
