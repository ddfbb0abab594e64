-- Builds on: basket_pairs
SELECT row_number() OVER (ORDER BY lift DESC, orders_with_both DESC, category_a, category_b)
        AS pair_rank,
    category_a, category_b, orders_with_both, expected_if_unrelated, support_pct,
    confidence_a_to_b_pct, lift,
    if(lift >= 1.2, 'Bundle', if(lift <= 0.8, 'Substitute', 'Chance')) AS verdict
FROM (
    SELECT * REPLACE ((round(100 * orders_with_both * total_orders
        / (orders_with_a * orders_with_b)) / 100)::DECIMAL(18, 2) AS lift)
    FROM basket_pairs
    WHERE orders_with_both >= 30
)
QUALIFY pair_rank <= 25
