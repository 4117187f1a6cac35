WITH placed_in_sequence AS (
    SELECT *, status IS DISTINCT FROM ['placed', 'cooking', 'picked', 'delivered'][
        row_number() OVER (PARTITION BY order_id ORDER BY msg_offset)
    ] AS departs
    FROM {{decoded_messages}}
    WHERE well_formed
)
SELECT
    order_id,
    CASE WHEN bool_or(departs) THEN 'wrong' WHEN count(*) = 4 THEN 'complete' ELSE 'in_progress' END
        AS verdict,
    count(*) AS message_count,
    min(msg_offset) FILTER (departs) AS first_wrong_offset,
    arg_min(status, msg_offset) FILTER (departs) AS first_wrong_status
FROM placed_in_sequence
GROUP BY order_id
