-- Builds on: fact_sessions
SELECT measure, count(*) FILTER (holds) AS sessions,
    100 * sessions / count(*) AS pct_of_all_sessions
FROM fact_sessions, LATERAL (VALUES
    ('all_sessions', true), ('department', reached_department), ('product', reached_product),
    ('cart', reached_cart), ('purchase', reached_purchase),
    ('product_without_department', reached_product > reached_department),
    ('cart_without_product', reached_cart > reached_product),
    ('purchase_without_cart', reached_purchase > reached_cart),
    ('purchase_without_department', reached_purchase > reached_department),
    ('longer_than_8_hours', session_seconds > 28800)
) AS measures (measure, holds)
GROUP BY measure
