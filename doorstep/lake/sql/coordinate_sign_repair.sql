WITH flips(preference, flip, lat_sign, lon_sign) AS (
    VALUES (1, 'lat', -1, 1), (2, 'lon', 1, -1), (3, 'both', -1, -1)
),
best AS (
    SELECT
        *, restaurant_lat * lat_sign AS lat, restaurant_lon * lon_sign AS lon,
        2 * 6371.0 * asin(sqrt(least(1,
            sin(radians(delivery_lat - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(delivery_lat))
            * sin(radians(delivery_lon - lon) / 2) ** 2
        ))) AS km
    FROM {{lake_batch_job}}, flips
    WHERE distance_km > 500
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY km, preference) = 1
)
SELECT
    order_id, flip AS repair,
    translate(printf('REST_%.2f_%.2f', lat, lon), '.-', 'pm') AS restaurant_id,
    lat AS restaurant_lat, lon AS restaurant_lon, distance_km AS old_distance_km, km AS distance_km
FROM best WHERE km <= 500
UNION ALL
SELECT order_id, 'none', restaurant_id, restaurant_lat, restaurant_lon, distance_km, distance_km
FROM best WHERE km > 500
