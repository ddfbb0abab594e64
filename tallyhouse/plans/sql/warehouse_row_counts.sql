-- Builds on: raw_load, stg_orders, dim_products, dim_distribution_centers, dim_customers
-- Builds on: fact_order_items, fact_sessions, fact_inventory_snapshot
SELECT 'raw' AS layer, table_name, row_count FROM raw_load
UNION VALUES
    ('staging', 'stg_users', (SELECT count(*) FROM stg_users)),
    ('staging', 'stg_orders', (SELECT count(*) FROM stg_orders)),
    ('staging', 'stg_products', (SELECT count(*) FROM stg_products)),
    ('staging', 'stg_distribution_centers', (SELECT count(*) FROM stg_distribution_centers)),
    ('staging', 'stg_inventory_items', (SELECT count(*) FROM stg_inventory_items)),
    ('staging', 'stg_events', (SELECT count(*) FROM stg_events)),
    ('staging', 'stg_order_items', (SELECT count(*) FROM stg_order_items)),
    ('marts', 'dim_date', DATE '2026-09-17' - DATE '2019-01-01' + 1),
    ('marts', 'dim_products', (SELECT count(*) FROM dim_products)),
    ('marts', 'dim_distribution_centers', (SELECT count(*) FROM dim_distribution_centers)),
    ('marts', 'dim_customers', (SELECT count(*) FROM dim_customers)),
    ('marts', 'fact_order_items', (SELECT count(*) FROM fact_order_items)),
    ('marts', 'fact_sessions', (SELECT count(*) FROM fact_sessions)),
    ('marts', 'fact_inventory_snapshot', (SELECT count(*) FROM fact_inventory_snapshot))
