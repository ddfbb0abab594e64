FROM (VALUES
    ('price_not_positive', 'BLOCKER', (SELECT count(*) FILTER (sale_price <= 0) FROM order_items)),
    ('retail_under_one', 'WATCH', (SELECT count(*) FILTER (retail_price < 1) FROM products)),
    ('cost_above_retail', 'WATCH', (SELECT count(*) FILTER (cost > retail_price) FROM products)),
    ('cost_missing', 'WATCH', (SELECT count(*) - count(nullif(cost, 0)) FROM products)),
    ('price_over_double_retail', 'WATCH',
        (SELECT count(*) FROM order_items
            SEMI JOIN products ON products.id = product_id AND sale_price > 2 * retail_price))
) AS results (check_name, severity, failing_rows)
