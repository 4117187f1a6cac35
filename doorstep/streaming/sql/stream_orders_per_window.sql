SELECT
    time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start, city, status,
    count(*) AS message_count,
    count(DISTINCT order_id) AS order_count
FROM {{decoded_messages}}
WHERE timely
GROUP BY ALL
