-- Builds on: returns_by_product
WITH categories AS (
    SELECT category, department, sum(COLUMNS('items_shipped|items_returned'))::BIGINT,
        100 * sum(items_returned) / nullif(sum(items_shipped), 0) AS return_rate_pct,
        sum(COLUMNS('net_revenue|margin|cancellation'))::DECIMAL(18, 2)
    FROM returns_by_product
    GROUP BY ALL
)
SELECT *,
    100 * margin_lost_to_return::DOUBLE / nullif(gross_margin + margin_lost_to_return, 0)
        AS pct_of_margin_lost,
    100 * margin_lost_to_return::DOUBLE / nullif(sum(margin_lost_to_return) OVER (), 0)
        AS pct_of_all_return_losses,
    rank() OVER (ORDER BY margin_lost_to_return DESC) AS leakage_rank
FROM categories
