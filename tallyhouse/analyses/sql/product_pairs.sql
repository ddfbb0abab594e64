-- Builds on: basket_contents
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_contents
)
SELECT a.product_id, b.product_id AS partner, a.baskets, b.baskets AS partner_baskets,
    a.total_orders, count(*) AS shared
FROM counted AS a JOIN counted AS b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
