-- Builds on: stg_products, stg_distribution_centers
SELECT product_id, product_name, category, brand, department, sku, list_cost, retail_price,
    list_margin_amount, list_margin_pct,
    -- The price bands and their upper limits.
    CASE
        WHEN retail_price < 25 THEN '1. Under $25'
        WHEN retail_price < 50 THEN '2. $25-$50'
        WHEN retail_price < 100 THEN '3. $50-$100'
        WHEN retail_price < 250 THEN '4. $100-$250'
        ELSE '5. $250+'
    END AS price_band,
    distribution_center_id, distribution_center_name, is_price_suspect, has_missing_attributes
FROM stg_products
NATURAL LEFT JOIN stg_distribution_centers
