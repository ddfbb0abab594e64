-- Builds on: category_performance
WITH years AS (
    SELECT category, department,
        sum(net_revenue * (order_year = 2021)::INT)::DECIMAL(18, 2) AS early,
        sum(net_revenue * (order_year = 2023)::INT)::DECIMAL(18, 2) AS middle,
        sum(net_revenue * (order_year = 2025)::INT)::DECIMAL(18, 2) AS late,
        sum(gross_margin * (order_year = 2025)::INT) AS margin,
        sum(early) OVER () AS all_early, sum(late) OVER () AS all_late
    FROM category_performance
    GROUP BY category, department
), tenths AS (
    -- Dividing whole cents keeps an exact half exact.
    SELECT *, round((100000 * (late - early))::HUGEINT / (100 * early)::HUGEINT) AS own,
        round((100000 * (all_late - all_early))::HUGEINT / nullif(100 * all_early, 0)::HUGEINT)
            AS company
    FROM years
    WHERE early > 0
)
SELECT category, department, early AS revenue_2021, middle AS revenue_2023, late AS revenue_2025,
    own / 10 AS growth_pct, company / 10 AS company_growth_pct,
    (own - company) / 10 AS growth_vs_company_pts,
    100 * early::DOUBLE / nullif(all_early, 0) AS share_2021_pct,
    100 * late::DOUBLE / nullif(all_late, 0) AS share_2025_pct,
    share_2025_pct - share_2021_pct AS share_shift_pts,
    100 * margin::DOUBLE / nullif(late, 0) AS margin_pct_2025,
    rank() OVER (ORDER BY late DESC) AS rank_by_size,
    CASE
        WHEN growth_vs_company_pts >= 50 THEN 'Buy deeper'
        WHEN growth_vs_company_pts >= 0 THEN 'Hold'
        WHEN growth_vs_company_pts >= -50 THEN 'Watch'
        ELSE 'Cut back'
    END AS buying_recommendation
FROM tenths
