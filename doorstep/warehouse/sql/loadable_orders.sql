-- The curated orders that the star accepts.
SELECT
    * REPLACE (if(isnan(order_amount), NULL, order_amount) AS order_amount),
    hour(time_ordered)::INTEGER AS hour,
    dayname(time_ordered) AS day_of_week
FROM {{lake_batch_job}}
WHERE restaurant_id IS NOT NULL AND city IS NOT NULL
    AND greatest(
        length(order_id), length(restaurant_id), length(driver_id),
        length(city), length(vehicle_type)
    ) <= 50
