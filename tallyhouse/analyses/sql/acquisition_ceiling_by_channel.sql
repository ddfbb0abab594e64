-- Builds on: model_credits, customer_value_curve
SELECT model, channel, count(*) AS customers,
    avg(at_first.cumulative_gross_margin) AS avg_margin_month_0,
    avg(a_year_on.cumulative_gross_margin) AS avg_margin_month_12,
    0.7 * avg_margin_month_0 AS max_cac_month_0, 0.7 * avg_margin_month_12 AS max_cac_month_12
FROM model_credits
JOIN customer_value_curve AS at_first USING (user_id)
JOIN customer_value_curve AS a_year_on USING (user_id)
WHERE at_first.month_index = 0 AND a_year_on.month_index = 12 AND a_year_on.is_observed
GROUP BY model, channel
