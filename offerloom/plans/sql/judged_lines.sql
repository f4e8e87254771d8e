-- Each delivered line with its JSON document, and whether it is blank and whether it is accepted.
WITH declared (feed, field, required, kinds) AS (VALUES
    ('events', 'person', true, NULL),
    ('events', 'event', true, NULL),
    ('events', 'time', true, ['BIGINT', 'UBIGINT']),
    ('events', 'value', true, ['OBJECT']),
    ('profiles', 'id', true, NULL),
    ('profiles', 'age', false, ['BIGINT', 'UBIGINT']),
    ('profiles', 'became_member_on', false, ['BIGINT', 'UBIGINT']),
    ('profiles', 'income', false, ['BIGINT', 'UBIGINT', 'DOUBLE']),
    ('offers', 'id', true, NULL),
    ('offers', 'offer_type', true, NULL),
    ('offers', 'difficulty', true, ['BIGINT', 'UBIGINT']),
    ('offers', 'reward', true, ['BIGINT', 'UBIGINT']),
    ('offers', 'duration', true, ['BIGINT', 'UBIGINT', 'DOUBLE']),
    ('offers', 'channels', true, ['ARRAY'])
), documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS document FROM feed_lines
), fields AS (
    SELECT *, coalesce(json_type(document, '$.' || field), 'NULL') AS kind
    FROM documents LEFT JOIN declared USING (feed)
)
SELECT line_id, feed, file_name, document, coalesce(trim(line, ' '), '') = '' AS blank,
       bool_and(field IS NOT NULL AND CASE WHEN kind = 'NULL' THEN NOT required
                ELSE kinds IS NULL OR list_contains(kinds, kind) END) AS accepted
FROM fields
GROUP BY ALL
