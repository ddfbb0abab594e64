WITH tallies (check_name, times) AS (
    SELECT 'duplicate_user', ARRAY(SELECT count(*) FROM shop_users GROUP BY id)
    UNION SELECT 'duplicate_order', ARRAY(SELECT count(*) FROM order_headers GROUP BY order_id)
    UNION SELECT 'duplicate_item', ARRAY(SELECT count(*) FROM order_items GROUP BY id)
    UNION SELECT 'duplicate_product', ARRAY(SELECT count(*) FROM products GROUP BY id)
    UNION SELECT 'duplicate_unit', ARRAY(SELECT count(*) FROM inventory_items GROUP BY id)
    UNION SELECT 'unit_sold_twice',
        ARRAY(SELECT count(*) FROM order_items GROUP BY inventory_item_id)
)
SELECT check_name, 'BLOCKER' AS severity, len([n FOR n IN times IF n > 1]) AS failing_rows
FROM tallies
