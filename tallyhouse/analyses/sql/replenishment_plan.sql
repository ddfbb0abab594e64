-- Builds on: fact_inventory_snapshot, stg_products, stg_distribution_centers
WITH lines AS (
    SELECT product_id, snapshot.distribution_center_id, units_on_hand, units_sold_90d,
        days_of_cover, list_cost,
        greatest(units_sold_90d - units_on_hand, 0) AS short,
        greatest(units_on_hand - units_sold_90d, 0) AS spare
    FROM fact_inventory_snapshot AS snapshot
    JOIN stg_distribution_centers USING (distribution_center_id)
    JOIN stg_products USING (product_id)
), served AS (
    SELECT *, (
        SELECT sum(other.spare) - coalesce(sum(other.short) FILTER (
            (other.days_of_cover, other.distribution_center_id)
                < (lines.days_of_cover, lines.distribution_center_id)
        ), 0)
        FROM lines AS other
        WHERE other.product_id = lines.product_id
    ) AS left_over
    FROM lines
    WHERE short > 0
)
SELECT product_id, distribution_center_id, units_on_hand, units_sold_90d, days_of_cover,
    least(short, greatest(left_over, 0))::BIGINT AS units_to_transfer,
    short - units_to_transfer AS units_to_buy,
    (units_to_buy * list_cost)::DECIMAL(18, 2) AS purchase_cost
FROM served
