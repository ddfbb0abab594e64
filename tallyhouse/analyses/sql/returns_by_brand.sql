-- Builds on: fact_order_items, dim_products
WITH brands AS (
    SELECT brand, count(*) AS items_shipped, count(*) FILTER (is_returned) AS items_returned,
        coalesce(sum(COLUMNS('gross_revenue|lost_to_return')), 0)::DECIMAL(18, 2)
    FROM fact_order_items JOIN dim_products USING (product_id)
    WHERE NOT is_cancelled
    GROUP BY brand
)
SELECT *, 100 * items_returned / items_shipped AS return_rate_pct,
    100 * revenue_lost_to_return::DOUBLE / nullif(gross_revenue, 0) AS return_rate_by_value_pct,
    rank() OVER (ORDER BY margin_lost_to_return DESC) AS leakage_rank
FROM brands
