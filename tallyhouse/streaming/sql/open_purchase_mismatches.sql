-- Builds on: stg_events, stg_order_items
SELECT coalesce(site.user_id, shop.user_id) AS user_id,
    coalesce(event_date, order_date) AS activity_date,
    coalesce(site.n, 0) AS purchase_events, coalesce(shop.n, 0) AS order_lines,
    purchase_events - order_lines AS difference
FROM (
    SELECT user_id, event_date, count(*) AS n FROM stg_events
    WHERE event_type = 'purchase' GROUP BY ALL
) AS site
FULL JOIN (SELECT user_id, order_date, count(*) AS n FROM stg_order_items GROUP BY ALL) AS shop
    ON site.user_id IS NOT DISTINCT FROM shop.user_id AND event_date = order_date
WHERE difference <> 0
