-- uses: judged_lines
WITH winners AS (
    SELECT document ->> 'id' AS id, document ->> 'gender' AS gender,
           TRY_CAST(document ->> 'age' AS INT) AS age,
           TRY_CAST(document ->> 'became_member_on' AS INT) AS became_member_on,
           TRY_CAST(document ->> 'income' AS DOUBLE) AS income
    FROM judged_lines
    WHERE feed = 'profiles' AND accepted
    QUALIFY line_id = max(line_id) OVER (PARTITION BY document ->> 'id')
)
SELECT w.*,
       CASE WHEN p.id IS NULL THEN 'inserted'
            WHEN w.gender IS DISTINCT FROM p.gender OR w.age IS DISTINCT FROM p.age
                 OR w.became_member_on IS DISTINCT FROM p.became_member_on
                 OR w.income IS DISTINCT FROM p.income THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners w LEFT JOIN profiles p ON p.id = w.id
UNION ALL
SELECT id, gender, age, became_member_on, income, 'unchanged'
FROM profiles ANTI JOIN winners USING (id)
