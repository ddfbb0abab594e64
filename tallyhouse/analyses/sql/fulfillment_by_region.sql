-- Builds on: fulfillment_by_market
WITH regions AS (
    SELECT region, count(DISTINCT user_id) AS customers,
        count(*) FILTER (is_net_sale) AS items_sold,
        coalesce(sum(COLUMNS('net_revenue|gross_margin')), 0)::DECIMAL(18, 2),
        list(hours_ship_to_delivery ORDER BY hours_ship_to_delivery NULLS LAST) AS hours,
        avg(100 * is_returned::INT) FILTER (NOT is_cancelled) AS return_rate_pct,
        avg(if(is_cancelled, 100, 0)) AS cancellation_rate_pct
    FROM fulfillment_by_market
    GROUP BY region
)
SELECT region, customers, items_sold, net_revenue, gross_margin,
    100 * net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0) AS pct_of_revenue,
    net_revenue::DOUBLE / customers AS revenue_per_customer,
    hours[(list_count(hours) + 1) // 2] AS median_hours_ship_to_delivery,
    hours[(9 * list_count(hours) + 9) // 10] AS p90_hours_ship_to_delivery,
    return_rate_pct, cancellation_rate_pct
FROM regions
