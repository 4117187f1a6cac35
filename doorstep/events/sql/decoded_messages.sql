-- Every message with its typed fields and the required keys that it lacks.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_matches(value, '^\s*\{') AND json_valid(value)
        THEN value::JSON END AS body
    FROM order_messages
),
extracted AS (
    SELECT
        *, body ->> 'timestamp' AS time_text,
        [
            CASE WHEN json_type(body -> name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(body ->> name AS DOUBLE) END
            FOR name IN ['restaurant_lat', 'restaurant_lon', 'delivery_lat', 'delivery_lon']
        ] AS coordinates
    FROM parsed
)
SELECT
    msg_offset, received_at, value,
    body IS NOT NULL AS is_object,
    body ->> 'order_id' AS order_id,
    body ->> 'status' AS status,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(time_text AS TIMESTAMP) END AS event_time,
    body ->> 'restaurant_id' AS restaurant_id,
    body ->> 'driver_id' AS driver_id,
    body ->> 'city' AS city,
    coordinates[1] AS restaurant_lat, coordinates[2] AS restaurant_lon,
    coordinates[3] AS delivery_lat, coordinates[4] AS delivery_lon,
    [
        name FOR name IN [
            'order_id', 'status', 'timestamp', 'restaurant_id', 'driver_id', 'city',
            'restaurant_lat', 'restaurant_lon', 'delivery_lat', 'delivery_lon'
        ] IF NOT list_contains(json_keys(body), name)
    ] AS absent_keys,
    coalesce(status IN ('placed', 'cooking', 'picked', 'delivered'), false) AS known_status,
    known_status AND len(absent_keys) = 0 AS well_formed,
    known_status AND order_id IS NOT NULL AND event_time IS NOT NULL AS usable,
    usable AND abs(epoch_us(event_time) - epoch_us(received_at)) <= 7200e6 AS timely
FROM extracted
