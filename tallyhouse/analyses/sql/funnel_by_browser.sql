-- Builds on: fact_sessions, funnel_sessions
SELECT browser, count(*) AS sessions, 100 * sessions / sum(sessions) OVER () AS pct_of_traffic,
    avg(if(deepest_step = 5, 100, 0)) AS conversion_pct,
    100 * sum(reached_purchase::INT) / nullif(sum(reached_cart::INT), 0) AS cart_to_purchase_pct,
    conversion_pct - (SELECT avg(100 * converted) FROM fact_sessions) AS conversion_vs_site_avg_pts,
    avg(if(deepest_step = 1, 100, 0)) AS pct_left_at_landing,
    avg(if(deepest_step = 4, 100, 0)) AS pct_abandoned_at_cart
FROM funnel_sessions
GROUP BY browser
