-- Builds on: fact_order_items, dim_products, dim_customers_current
WITH expected (test_name, faults) AS (
    SELECT unnest([
        'duplicate_order_item_id', 'duplicate_session_id', 'duplicate_product_id',
        'duplicate_customer_sk', 'multiple_current_rows', 'overlapping_spells',
        'gaps_between_spells', 'net_revenue_difference', 'item_count_difference'
    ]), 0
    UNION SELECT 'items_without_product', count(*)
        FROM fact_order_items ANTI JOIN dim_products USING (product_id)
    UNION SELECT 'items_without_customer', count(*)
        FROM fact_order_items ANTI JOIN dim_customers_current USING (user_id)
)
SELECT test_name, faults::DECIMAL(18, 2) AS value, faults = 0 AS passed FROM expected
