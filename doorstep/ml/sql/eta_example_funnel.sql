SELECT
    count(*) AS rows_read,
    count(*) FILTER (
        driver_age IS NOT NULL AND vehicle_type IS NOT NULL
        AND NOT isnan(driver_rating) AND NOT isnan(delivery_time_min) AND NOT isnan(distance_km)
    ) AS complete_rows,
    (SELECT count(*) FROM {{eta_training_set}}) AS rows_within_cut
FROM fact_order
JOIN dim_driver USING (driver_key)
