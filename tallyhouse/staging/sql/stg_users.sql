WITH trimmed AS (
    SELECT DISTINCT * REPLACE (
        regexp_replace(gender, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS gender,
        regexp_replace(country, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS country,
        created_at AT TIME ZONE 'UTC' AS created_at)
    FROM shop_users
), spelled AS (
    SELECT * REPLACE (
        if(gender <> '', gender, 'Unknown') AS gender,
        CASE coalesce(country, '')
            WHEN '' THEN 'Unknown' WHEN 'Brasil' THEN 'Brazil' WHEN 'Deutschland' THEN 'Germany'
            WHEN 'España' THEN 'Spain' WHEN 'Espana' THEN 'Spain' ELSE country
        END AS country)
    FROM trimmed
    WHERE created_at <= '2026-09-17 23:59:59'
)
SELECT id AS user_id, age, gender, country, state, city, postal_code, latitude, longitude,
    created_at AS signup_ts,
    created_at::DATE AS signup_date,
    date_trunc('month', created_at)::DATE AS signup_cohort_month,
    CASE traffic_source
        WHEN 'Search' THEN 'Paid Search' WHEN 'Organic' THEN 'Organic'
        WHEN 'Facebook' THEN 'Paid Social' WHEN 'Email' THEN 'Email'
        WHEN 'Display' THEN 'Display & Video' ELSE 'Unknown'
    END AS signup_channel,
    (traffic_source IN ('Search', 'Facebook', 'Display')) IS TRUE AS signup_channel_is_paid,
    if(count(*) OVER (PARTITION BY country) < 50, 'Other', country) AS market,
    coalesce(regions.name, 'Other') AS region
FROM spelled
-- The sales regions and their countries.
LEFT JOIN (VALUES
    ('North America', ['United States']),
    ('Asia Pacific', ['China', 'South Korea', 'Japan', 'Australia']),
    ('Latin America', ['Brazil', 'Colombia']),
    ('Europe', ['United Kingdom', 'France', 'Germany', 'Spain', 'Belgium', 'Poland', 'Austria'])
) AS regions (name, countries) ON list_contains(countries, country)
