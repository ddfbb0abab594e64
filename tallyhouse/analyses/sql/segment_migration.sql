-- Builds on: dim_customers, dim_customers_current
SELECT year(later.valid_from) AS move_year, earlier.segment AS from_segment,
    later.segment AS to_segment, count(*) AS moves, count(DISTINCT user_id) AS customers,
    avg(earlier.days_in_segment) AS avg_days_before_move,
    count(DISTINCT user_id) FILTER (now.segment = earlier.segment) AS customers_back_now
FROM dim_customers AS earlier
JOIN dim_customers AS later USING (user_id)
JOIN dim_customers_current AS now USING (user_id)
WHERE later.valid_from = earlier.valid_to + 1
GROUP BY ALL
