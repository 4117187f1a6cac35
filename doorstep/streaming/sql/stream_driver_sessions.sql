WITH gaps AS (
    SELECT
        *, event_time - lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) AS pause
    FROM {{decoded_messages}}
    WHERE timely AND status IN ('picked', 'delivered') AND driver_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= INTERVAL 90 MINUTES)
        OVER (PARTITION BY driver_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT
    driver_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(DISTINCT order_id) FILTER (status = 'picked') AS pickups,
    count(DISTINCT order_id) FILTER (status = 'delivered') AS deliveries
FROM numbered
GROUP BY driver_id, session_no
