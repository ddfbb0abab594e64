WITH trimmed AS (
    SELECT DISTINCT *,
        regexp_replace(COLUMNS('^(name|category|brand|department)$'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS "bare_\1"
    FROM products
)
SELECT id AS product_id,
    if(bare_name <> '', bare_name, 'Unknown') AS product_name,
    if(bare_category <> '', bare_category, 'Unknown') AS category,
    if(bare_brand <> '', bare_brand, 'Unknown') AS brand,
    if(bare_department <> '', bare_department, 'Unknown') AS department,
    sku,
    cost::DECIMAL(18, 2) AS list_cost,
    retail_price::DECIMAL(18, 2) AS retail_price,
    (retail_price - cost)::DECIMAL(18, 2) AS list_margin_amount,
    100 * list_margin_amount::DOUBLE / nullif(retail_price, 0) AS list_margin_pct,
    distribution_center_id,
    retail_price < 1 AS is_price_suspect,
    (trimmed.category || trimmed.brand) IS NULL AS has_missing_attributes
FROM trimmed
