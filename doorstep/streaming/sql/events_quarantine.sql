SELECT
    msg_offset,
    CASE
        WHEN NOT is_object THEN 'not_json'
        WHEN len(absent_keys) > 0 THEN 'missing_fields'
        WHEN NOT known_status THEN 'bad_status'
        WHEN order_id IS NULL THEN 'null_order_id'
        ELSE 'bad_timestamp'
    END AS reason,
    if(reason = 'missing_fields', array_to_string(absent_keys, ','), NULL) AS missing_fields,
    value
FROM {{decoded_messages}}
WHERE NOT (usable AND well_formed)
