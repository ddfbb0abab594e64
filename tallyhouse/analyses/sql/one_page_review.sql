-- Builds on: weekly_business_review
FROM weekly_business_review WHERE is_recent ORDER BY week_start DESC
