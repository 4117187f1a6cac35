WITH gaps AS (
    SELECT *, lag(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS previous_arrival
    FROM {{decoded_messages}}
    WHERE usable
),
stretches AS (
    SELECT *, max(received_at) FILTER (
        previous_arrival IS NULL OR received_at > previous_arrival + INTERVAL 2 HOURS
    ) OVER (PARTITION BY order_id ORDER BY received_at) AS stretch
    FROM gaps
),
winners AS (
    SELECT * FROM stretches
    QUALIFY row_number() OVER (
        PARTITION BY order_id, stretch, status ORDER BY event_time DESC, msg_offset DESC
    ) = 1
)
SELECT * EXCLUDE (restaurant_lat, restaurant_lon, delivery_lat, delivery_lon)
    RENAME (stretch AS stretch_start)
FROM {{orders_from_winners}}
