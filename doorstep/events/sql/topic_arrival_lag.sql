WITH lags AS (
    SELECT status, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS seconds
    FROM {{decoded_messages}}
    WHERE usable
)
SELECT
    status,
    CASE
        WHEN seconds < 0 THEN 'ahead'
        WHEN seconds <= 60 THEN 'within_1_min'
        WHEN seconds <= 900 THEN 'within_15_min'
        WHEN seconds <= 7200 THEN 'within_2_h'
        ELSE 'too_late'
    END AS lag_band,
    count(*) AS event_count, min(seconds) AS min_lag_sec, max(seconds) AS max_lag_sec,
    count(*) / sum(count(*)) OVER (PARTITION BY status) AS share_of_status
FROM lags
GROUP BY status, lag_band
