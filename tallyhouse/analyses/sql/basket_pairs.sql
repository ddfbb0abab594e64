-- Builds on: basket_contents
WITH holders AS (
    SELECT category, total_orders, list(DISTINCT order_id) AS baskets
    FROM basket_contents
    GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b,
    len(list_intersect(a.baskets, b.baskets)) AS orders_with_both,
    len(a.baskets) AS orders_with_a, len(b.baskets) AS orders_with_b, total_orders,
    100 * orders_with_both / total_orders AS support_pct,
    100 * orders_with_both / orders_with_a AS confidence_a_to_b_pct,
    orders_with_a * orders_with_b / total_orders AS expected_if_unrelated,
    orders_with_both / expected_if_unrelated AS lift
FROM holders AS a JOIN holders AS b USING (total_orders)
WHERE category_a < category_b AND orders_with_both > 0
