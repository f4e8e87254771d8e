-- uses: customer_features
SELECT customer_id, split,
       coalesce(COLUMNS(* EXCLUDE (
           customer_id, split, gender, date_registered, gender_NA, income_NA, age_NA,
           age_quantile_range, age_quantile_label, days_reg_quantile_range,
           days_reg_quantile_label, income_quantile_range, income_quantile_label)), 0),
       (gender = 'F')::INT AS gender_F, (gender = 'M')::INT AS gender_M,
       (gender NOT IN ('F', 'M'))::INT AS gender_Missing,
       split_part(coalesce(age_quantile_label, '0'), '-', 1)::INT // 20 AS age_quantile_label_enc,
       split_part(coalesce(days_reg_quantile_label, '0'), '-', 1)::INT // 10
           AS days_reg_quantile_label_enc,
       split_part(coalesce(income_quantile_label, '0'), '-', 1)::INT // 20
           AS income_quantile_label_enc
FROM customer_features
