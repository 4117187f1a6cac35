-- Orders from a relation "winners" that holds one event per order, stretch and status.
SELECT
    order_id, stretch, placed.restaurant_id, placed.driver_id, placed.city,
    placed.restaurant_lat, placed.restaurant_lon, placed.delivery_lat, placed.delivery_lon,
    placed.event_time AS time_ordered,
    picked.event_time AS time_picked,
    delivered.event_time AS time_delivered,
    2 * 6371.0 * asin(sqrt(
        sin(radians(placed.delivery_lat - placed.restaurant_lat) / 2) ** 2
        + cos(radians(placed.restaurant_lat)) * cos(radians(placed.delivery_lat))
        * sin(radians(placed.delivery_lon - placed.restaurant_lon) / 2) ** 2
    )) AS distance_km,
    epoch(time_picked - time_ordered) / 60 AS prep_time_min,
    epoch(time_delivered - time_picked) / 60 AS delivery_time_min,
    delivery_time_min > 45 AS is_late
FROM winners AS placed
JOIN winners AS picked USING (order_id, stretch)
JOIN winners AS delivered USING (order_id, stretch)
WHERE placed.status = 'placed' AND picked.status = 'picked' AND delivered.status = 'delivered'
