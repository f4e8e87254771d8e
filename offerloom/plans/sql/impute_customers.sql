-- uses: split_customers
SELECT customer_id, split, coalesce(gender, 'Missing') AS gender,
       coalesce(nullif(age, 118),
                median(nullif(age, 118)::DOUBLE) FILTER (split = 'train') OVER ()) AS age,
       coalesce(income, median(income) FILTER (split = 'train') OVER ()) AS income,
       (p.gender IS NULL)::INT AS gender_NA, (p.income IS NULL)::INT AS income_NA,
       (p.age IS NOT DISTINCT FROM 118)::INT AS age_NA
FROM profiles p JOIN split_customers ON customer_id = id
