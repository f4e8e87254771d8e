-- uses: member_bins
SELECT customer_id, split, value::INT AS days_registered, label AS days_reg_quantile_label,
       low AS days_reg_low, high AS days_reg_high
FROM member_bins
WHERE feature = 'days_registered'
