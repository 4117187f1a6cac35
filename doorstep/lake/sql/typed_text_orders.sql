-- The text drop with its cells cast to the raw layer's types.
WITH parsed AS (
    SELECT
        nullif(COLUMNS('_id$|_type$|^city$'), ''),
        CASE WHEN regexp_full_match(
            COLUMNS('_lat$|_lon$|_age$|_rating$|_amount$'),
            ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *'
        ) AND NOT isinf(try_cast(COLUMNS('_lat$|_lon$|_age$|_rating$|_amount$') AS DOUBLE))
            THEN try_cast(COLUMNS('_lat$|_lon$|_age$|_rating$|_amount$') AS DOUBLE) END,
        CASE WHEN regexp_full_match(order_date, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(trim(order_date) AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(
            COLUMNS('^time_'), ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)? *'
        ) THEN try_cast(trim(COLUMNS('^time_')) AS TIMESTAMP) END
    FROM raw_orders_text
)
SELECT
    order_id, driver_id, try_cast(trunc(driver_age) AS INTEGER)::BIGINT AS driver_age,
    driver_rating, restaurant_lat, restaurant_lon, delivery_lat, delivery_lon,
    order_type, vehicle_type, restaurant_id, city,
    order_date, time_ordered, time_picked, time_delivered, order_amount
FROM parsed
