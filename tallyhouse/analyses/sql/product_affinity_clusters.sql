-- Builds on: product_pairs
WITH RECURSIVE linked AS (
    SELECT product_id, partner
    FROM product_pairs
    WHERE shared >= 2 AND 10 * shared * total_orders >= 12 * baskets * partner_baskets
), reaches AS (
    FROM linked
    UNION
    SELECT reaches.product_id, linked.partner
    FROM reaches JOIN linked ON linked.product_id = reaches.partner
)
SELECT product_id, min(partner) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE linked.product_id = reaches.product_id) AS links
FROM reaches
GROUP BY product_id
