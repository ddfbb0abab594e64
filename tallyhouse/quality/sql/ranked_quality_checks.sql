-- Builds on: dq_referential_integrity, dq_unique_keys, dq_header_vs_lines
-- Builds on: dq_timestamps, dq_money, dq_dimension_values
SELECT *, row_number() OVER (ORDER BY severity, failing_rows DESC, check_name) AS report_position
FROM (
    FROM dq_referential_integrity UNION FROM dq_unique_keys UNION FROM dq_header_vs_lines
    UNION FROM dq_timestamps UNION FROM dq_money UNION FROM dq_dimension_values
)
