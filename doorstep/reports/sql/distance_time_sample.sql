WITH points AS (
    SELECT DISTINCT city, is_late, order_id, distance_km, delivery_time_min
    FROM fact_order
    JOIN dim_zone USING (zone_key)
    WHERE is_late IS NOT NULL AND order_id IS NOT NULL
        AND NOT isnan(distance_km) AND NOT isnan(delivery_time_min)
)
SELECT *, greatest(count(*) OVER (PARTITION BY city, is_late) / 100, 1) AS weight
FROM points
QUALIFY row_number() OVER (
    PARTITION BY city, is_late ORDER BY md5(order_id), order_id, distance_km, delivery_time_min
) <= 100
