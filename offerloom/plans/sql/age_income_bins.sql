-- uses: member_bins
SELECT customer_id, a.split,
       a.value AS age, a.label AS age_quantile_label, a.low AS age_low, a.high AS age_high,
       i.value AS income, i.label AS income_quantile_label, i.low AS income_low,
       i.high AS income_high
FROM member_bins a JOIN member_bins i USING (customer_id)
WHERE a.feature = 'age' AND i.feature = 'income'
