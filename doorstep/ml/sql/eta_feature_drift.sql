WITH trips AS (
    SELECT true AS is_train, distance_km, driver_age, driver_rating, vehicle_type
    FROM {{eta_training_set}}
    WHERE split = 'train'
    UNION ALL
    SELECT false, distance_km, driver_age, driver_rating, vehicle_type
    FROM {{lake_batch_job}}
    WHERE distance_km <= 20
        AND driver_age IS NOT NULL AND driver_rating IS NOT NULL AND vehicle_type IS NOT NULL
),
binned(is_train, feature, bin) AS (
    SELECT is_train, 'distance_km', floor(distance_km / 2)::BIGINT::VARCHAR FROM trips
    UNION ALL SELECT is_train, 'driver_age', floor(driver_age / 5)::BIGINT::VARCHAR FROM trips
    UNION ALL SELECT is_train, 'driver_rating', floor(driver_rating * 4)::BIGINT::VARCHAR FROM trips
    UNION ALL SELECT is_train, 'vehicle_type', vehicle_type FROM trips
),
bins AS (
    SELECT feature, count(*) FILTER (is_train) AS earlier, count(*) FILTER (NOT is_train) AS later
    FROM binned
    GROUP BY feature, bin
),
shares AS (
    SELECT
        *,
        (later + 0.5e0) / sum(later + 0.5e0) OVER (PARTITION BY feature) AS p,
        (earlier + 0.5e0) / sum(earlier + 0.5e0) OVER (PARTITION BY feature) AS q
    FROM bins
)
SELECT
    feature, sum(earlier)::BIGINT AS train_rows, sum(later)::BIGINT AS current_rows,
    sum((p - q) * ln(p / q)) AS stability_index, stability_index > 0.2 AS drifted
FROM shares
GROUP BY feature
