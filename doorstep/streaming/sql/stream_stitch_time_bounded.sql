WITH winners AS (
    SELECT *, 0 AS stretch
    FROM {{decoded_messages}}
    WHERE timely
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY msg_offset) = 1
)
SELECT * EXCLUDE (stretch)
FROM {{orders_from_winners}}
WHERE prep_time_min BETWEEN 0 AND 120 AND delivery_time_min BETWEEN 0 AND 120
