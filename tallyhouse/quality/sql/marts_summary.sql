-- Builds on: dim_customers, fact_order_items, fact_sessions, fact_inventory_snapshot
WITH figures (section, item, quantity, amount) AS (
    SELECT 'history', unnest(['spells', 'customers', 'ever_vip', 'lost_vip']),
        unnest([spells, customers, ever_vip, ever_vip - vip_now]),
        unnest([spells / nullif(customers, 0)])
    FROM (
        SELECT count(*) AS spells, count(DISTINCT user_id) AS customers,
            count(DISTINCT user_id) FILTER (segment = 'VIP') AS ever_vip,
            count(*) FILTER (segment = 'VIP' AND is_current) AS vip_now
        FROM dim_customers
    )
    UNION SELECT 'segment', segment, count(*), sum(net_revenue_to_date)
        FROM dim_customers WHERE is_current GROUP BY segment
    UNION SELECT 'discount', unnest(['all_items', 'at_list', 'below_list']),
        unnest([count(*), count(*) FILTER (discount_amount = 0),
            count(*) FILTER (discount_amount > 0)]),
        unnest([NULL, NULL, avg(discount_amount) FILTER (discount_amount > 0)])
        FROM fact_order_items
    UNION SELECT 'customer_mix', customer_type, count(*), coalesce(sum(net_revenue), 0)
        FROM fact_order_items WHERE is_net_sale GROUP BY customer_type
    UNION SELECT 'funnel', unnest(['sessions', 'converted', 'signed_in', 'purchase_gap']),
        unnest([count(*), count(*) FILTER (reached_purchase), count(user_id),
            coalesce(sum(items_purchased), 0) - (SELECT count(*) FROM fact_order_items)]),
        unnest([NULL, avg(100 * converted), avg(100 * is_signed_in::INT)])
        FROM fact_sessions
    UNION SELECT 'stock', stock_status, count(*), sum(stock_value_at_cost)
        FROM fact_inventory_snapshot GROUP BY stock_status
)
SELECT section, item, quantity::BIGINT AS quantity, amount FROM figures
