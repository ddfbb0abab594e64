-- Builds on: cohort_retention
FROM (
    SELECT cohort_month, cohort_customers, 'month_' || months_since_first_purchase AS cell,
        retention_pct
    FROM cohort_retention
) PIVOT (max(retention_pct) FOR cell IN (
    'month_0', 'month_1', 'month_2', 'month_3', 'month_4', 'month_5', 'month_6', 'month_7',
    'month_8', 'month_9', 'month_10', 'month_11', 'month_12'
))
