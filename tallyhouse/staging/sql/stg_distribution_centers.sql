WITH measured AS (
    SELECT *, nullif(length(regexp_split_to_array(name, '[\t-\r ]')[-1]), 0) AS last_word
    FROM distribution_centers
)
SELECT id AS distribution_center_id, name AS distribution_center_name,
    if(last_word < length(name), left(name, length(name) - last_word - 1), NULL) AS dc_city,
    right(name, last_word) AS dc_state,
    latitude, longitude
FROM measured
