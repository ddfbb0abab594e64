-- Builds on: fact_sessions
SELECT channel, channel_is_paid, count(*) AS sessions,
    100 * sessions / sum(sessions) OVER () AS pct_of_traffic,
    avg(100 * reached_product::INT) AS pct_reaching_product,
    avg(100 * reached_cart::INT) AS pct_reaching_cart,
    avg(100 * converted) AS conversion_pct,
    100 * sum(converted) / nullif(sum(reached_cart::INT), 0) AS cart_to_purchase_pct,
    avg(event_count) AS avg_pages_viewed, avg(session_seconds) / 60 AS avg_minutes_on_site,
    avg(100 * is_signed_in::INT) AS pct_signed_in,
    conversion_pct - (SELECT avg(100 * converted) FROM fact_sessions) AS conversion_vs_site_avg_pts
FROM fact_sessions
GROUP BY channel, channel_is_paid
