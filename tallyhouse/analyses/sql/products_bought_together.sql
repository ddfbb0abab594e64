-- Builds on: product_pairs
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, partner) AS partner_rank,
    partner AS partner_product_id, shared AS orders_with_both, baskets AS orders_with_product,
    100 * shared / baskets AS confidence_pct,
    shared * total_orders / (baskets * partner_baskets) AS lift
FROM product_pairs
QUALIFY partner_rank <= 5
