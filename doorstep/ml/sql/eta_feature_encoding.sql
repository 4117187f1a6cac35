WITH encodable AS (
    SELECT *, (
        SELECT coalesce(list(DISTINCT vehicle_type ORDER BY vehicle_type), [])
        FROM {{eta_training_set}}
        WHERE split = 'train'
    ) AS categories
    FROM {{lake_batch_job}}
    WHERE driver_age IS NOT NULL AND driver_rating IS NOT NULL AND vehicle_type IS NOT NULL
)
SELECT
    order_id, vehicle_type,
    list_contains(categories, vehicle_type) AS known_vehicle,
    [(category = vehicle_type)::DOUBLE FOR category IN categories]
        || [distance_km, driver_age, driver_rating] AS features
FROM encodable
