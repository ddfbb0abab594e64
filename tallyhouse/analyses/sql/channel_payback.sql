-- Builds on: customer_value_curve, stg_users, acquisition_ceiling_by_channel
WITH charges AS (
    SELECT
        CASE
            WHEN traffic_source IN ('Search', 'Adwords') THEN 'Paid Search'
            WHEN traffic_source IN ('Display', 'YouTube') THEN 'Display & Video'
            WHEN traffic_source = 'Facebook' THEN 'Paid Social'
            WHEN traffic_source IN ('Organic', 'Email') THEN traffic_source
            ELSE 'Unknown'
        END AS channel,
        date_trunc('month', charged_at)::DATE AS cohort_month, sum(amount) AS spent
    FROM (SELECT DISTINCT * FROM marketing_spend)
    GROUP BY ALL
), tenures AS (
    SELECT coalesce(signup_channel, 'Unknown') AS channel, cohort_month, month_index, is_observed,
        count(*) AS customers, sum(cumulative_gross_margin) AS margin
    FROM customer_value_curve LEFT JOIN stg_users USING (user_id)
    GROUP BY ALL
), months AS (
    SELECT channel, cohort_month, coalesce(spent, 0)::DECIMAL(18, 2) AS spend,
        coalesce(customers, 0) AS new_customers,
        spend / nullif(new_customers, 0) AS cost_per_customer
    FROM charges FULL JOIN (FROM tenures WHERE month_index = 0) USING (channel, cohort_month)
    WHERE cohort_month <= '2026-08-01'
)
SELECT m.*,
    sum(spend) OVER so_far / nullif(sum(new_customers) OVER so_far, 0) AS cost_per_customer_to_date,
    max_cac_month_0, max_cac_month_12,
    CASE
        WHEN cost_per_customer <= max_cac_month_0 THEN 'First order'
        WHEN cost_per_customer <= max_cac_month_12 THEN 'Twelve months'
        WHEN cost_per_customer > max_cac_month_12 THEN 'Over ceiling'
    END AS verdict,
    (
        SELECT min(month_index) FROM tenures t
        WHERE t.channel = m.channel AND t.cohort_month = m.cohort_month
            AND is_observed AND margin >= spend
    ) AS payback_month
FROM months m
LEFT JOIN acquisition_ceiling_by_channel c ON c.channel = m.channel AND model = 'Signup record'
WINDOW so_far AS (PARTITION BY m.channel ORDER BY cohort_month)
