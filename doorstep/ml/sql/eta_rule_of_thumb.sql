SELECT
    order_id, distance_km, delivery_time_min,
    greatest(5, distance_km / 18 * 60 + 5) AS expected_min,
    abs(delivery_time_min - expected_min) <= 0.25 * expected_min AS as_expected
FROM {{lake_batch_job}}
