-- Builds on: stg_order_items
WITH buyers AS (
    SELECT user_id, min(order_date) FILTER (is_net_sale) AS first_order_date,
        max(order_date) FILTER (is_net_sale) AS last_order_date,
        DATE '2026-09-17' - last_order_date AS recency_days,
        count(DISTINCT order_id) FILTER (is_net_sale) AS frequency_orders,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS monetary_value,
        coalesce(sum(gross_margin), 0)::DECIMAL(18, 2) AS gross_margin,
        count(*) FILTER (is_cancelled) AS items_cancelled,
        count(*) FILTER (is_returned) AS items_returned,
        count(*) FILTER (NOT is_cancelled) AS items_shipped,
        100 * items_returned / items_shipped AS return_rate_pct,
        monetary_value::DOUBLE / frequency_orders AS avg_order_value
    FROM stg_order_items
    GROUP BY user_id
    HAVING user_id IS NOT NULL AND frequency_orders > 0
), fifths AS (
    SELECT *, ntile(5) OVER (ORDER BY last_order_date, user_id) AS r_score,
        ntile(5) OVER (ORDER BY frequency_orders, last_order_date, user_id) AS f_score,
        ntile(5) OVER (ORDER BY monetary_value, user_id) AS m_score,
        r_score + f_score + m_score AS rfm_total, concat(r_score, f_score, m_score) AS rfm_cell
    FROM buyers
)
SELECT fifths.*, rfm_segment, priority::BIGINT AS campaign_priority
-- The segments in the order in which they are tried, each with its priority and its rule.
FROM fifths, LATERAL (VALUES
    (1, 'Champions', 2, least(r_score, f_score, m_score) >= 4),
    (2, 'Loyal', 4, least(r_score, f_score, m_score) >= 3),
    (3, 'Promising newcomers', 5, r_score >= 4 AND f_score <= 2),
    (4, 'Cannot lose them', 1, r_score <= 2 AND least(f_score, m_score) >= 4),
    (5, 'At risk', 3, r_score <= 2 AND f_score >= 3),
    (6, 'Needs attention', 6, r_score = 3),
    (7, 'Hibernating', 7, r_score <= 2 AND m_score >= 3),
    (8, 'Lost', 8, true)
) AS segments (tried, rfm_segment, priority, fits)
WHERE fits
QUALIFY tried = min(tried) OVER (PARTITION BY user_id)
