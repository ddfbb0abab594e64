SELECT order_id, user_id, status AS order_status,
    created_at AT TIME ZONE 'UTC' AS order_ts,
    order_ts::DATE AS order_date,
    date_trunc('month', order_ts)::DATE AS order_month,
    COLUMNS('shipped_at|delivered_at|returned_at') AT TIME ZONE 'UTC',
    num_of_item AS header_item_count,
    order_status = 'Cancelled' AS is_cancelled,
    order_status = 'Returned' AS is_returned
FROM (SELECT DISTINCT * FROM order_headers)
WHERE order_ts <= '2026-09-17 23:59:59'
