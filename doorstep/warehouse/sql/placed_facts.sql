-- The facts that have both a zone and a date row, with NaN as null.
SELECT * REPLACE (
    if(isnan(distance_km), NULL, distance_km) AS distance_km,
    if(isnan(prep_time_min), NULL, prep_time_min) AS prep_time_min,
    if(isnan(delivery_time_min), NULL, delivery_time_min) AS delivery_time_min,
    if(isnan(order_amount), NULL, order_amount) AS order_amount
)
FROM fact_order
JOIN dim_zone USING (zone_key)
JOIN dim_date USING (date_key)
