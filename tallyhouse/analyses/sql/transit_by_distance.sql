-- Builds on: stg_order_items, stg_users, stg_distribution_centers
WITH parcels AS (
    SELECT hours_ship_to_delivery AS hours,
        sin(radians(u.latitude)) * sin(radians(c.latitude))
            + cos(radians(u.latitude)) * cos(radians(c.latitude))
                * cos(radians(u.longitude - c.longitude)) AS cosine
    FROM stg_order_items
    JOIN (FROM stg_users WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS u USING (user_id)
    JOIN (FROM stg_distribution_centers WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS c
        USING (distribution_center_id)
    WHERE hours IS NOT NULL AND NOT isnan(cosine)
)
SELECT floor(6.371 * acos(least(greatest(cosine, -1), 1)))::BIGINT * 1000 AS from_km,
    count(*) AS deliveries,
    quantile_disc(hours, 0.5) AS median_hours,
    quantile_disc(hours, 0.9) AS p90_hours
FROM parcels
GROUP BY from_km
