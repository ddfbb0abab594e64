-- Builds on: weekly_business_review, rfm_segments, stock_position, category_growth
WITH largest AS (
    SELECT category, sum(stock_value_at_cost)::DOUBLE AS cash, sum(units_sold_90d) AS sold
    FROM stock_position
    GROUP BY category
    ORDER BY cash DESC, category
    LIMIT 10
), series (chart, label, metrics, figures) AS (
    SELECT 'weekly_trend', week_start::VARCHAR, ['net_revenue', 'revenue_4_week_avg'],
        [net_revenue, revenue_4_week_avg]
    FROM weekly_business_review
    UNION SELECT 'segments', rfm_segment, ['customers', 'monetary_value'],
        [count(*), sum(monetary_value)]
    FROM rfm_segments GROUP BY rfm_segment
    UNION SELECT 'trapped_cash', category,
        ['stock_value_at_cost', 'annual_holding_cost', 'units_sold_90d'], [cash, cash / 4, sold]
    FROM largest
    UNION SELECT 'growth', category, [department], [growth_vs_company_pts] FROM category_growth
)
SELECT chart, label, unnest(metrics) AS metric, unnest(figures) AS value FROM series
