-- Builds on: line_check_results
SELECT order_month, check_name, severity, count(*) AS rows_checked,
    count(*) FILTER (failed) AS failing_rows
FROM line_check_results
GROUP BY ALL
