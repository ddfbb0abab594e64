FROM (VALUES
    ('product_copy_drift', 'WATCH',
        (SELECT count(*) FROM inventory_items SEMI JOIN products ON products.id = product_id
            AND (product_category <> category OR product_brand <> brand
                OR product_department <> department))),
    ('country_local_spelling', 'WATCH',
        (SELECT count(*) FILTER (country IN ('Brasil', 'Deutschland', 'España', 'Espana'))
            FROM shop_users)),
    ('product_missing_attributes', 'WATCH',
        (SELECT count(*) - count(category || brand) FROM products)),
    ('user_missing_country', 'WATCH', (SELECT count(*) - count(country) FROM shop_users)),
    ('event_missing_session', 'WATCH', (SELECT count(*) - count(session_id) FROM web_events)),
    ('small_countries', 'INFO',
        (SELECT count(*) FILTER (n < 50)
            FROM (SELECT count(*) AS n FROM shop_users GROUP BY country)))
) AS results (check_name, severity, failing_rows)
