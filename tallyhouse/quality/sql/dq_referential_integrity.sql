FROM (VALUES
    ('item_without_order', 'BLOCKER',
        (SELECT count(*) FROM order_items ANTI JOIN order_headers USING (order_id))),
    ('item_without_user', 'BLOCKER',
        (SELECT count(*) FROM order_items ANTI JOIN shop_users ON shop_users.id = user_id)),
    ('item_without_product', 'BLOCKER',
        (SELECT count(*) FROM order_items ANTI JOIN products ON products.id = product_id)),
    ('item_without_unit', 'BLOCKER',
        (SELECT count(*) FROM order_items ANTI JOIN inventory_items u ON u.id = inventory_item_id)),
    ('product_without_center', 'WATCH',
        (SELECT count(*) FROM products
            ANTI JOIN distribution_centers c ON c.id = distribution_center_id)),
    ('anonymous_events', 'INFO', (SELECT count(*) - count(user_id) FROM web_events))
) AS results (check_name, severity, failing_rows)
