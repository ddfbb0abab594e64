-- Builds on: stg_order_items, stg_users, stg_distribution_centers
WITH lanes AS (
    SELECT region, distribution_center_id, distribution_center_name, count(*) AS items_shipped,
        avg(100 * has_valid_ship_timeline::INT) AS valid_timeline_pct,
        quantile_disc(hours_ship_to_delivery, 0.5) AS median_hours_ship_to_delivery,
        quantile_disc(hours_order_to_ship, 0.5) AS median_hours_order_to_ship,
        quantile_disc(hours_order_to_delivery, 0.5) AS median_hours_order_to_delivery
    FROM stg_order_items
    JOIN stg_users USING (user_id)
    JOIN stg_distribution_centers USING (distribution_center_id)
    WHERE shipped_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(median_hours_ship_to_delivery IS NULL, NULL, 1 + (
    SELECT count(*) FROM lanes AS other
    WHERE other.region = lanes.region
        AND other.median_hours_ship_to_delivery > lanes.median_hours_ship_to_delivery
)) AS slowest_rank
FROM lanes
