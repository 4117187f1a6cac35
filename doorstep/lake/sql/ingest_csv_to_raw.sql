WITH dispatched AS (
    SELECT * FROM dispatch_log
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_amount, city, order_date, time_ordered, time_picked, time_delivered
    ) = 1
)
SELECT
    exported.* EXCLUDE (file_name, line_no),
    translate(
        'REST_' || coalesce(printf('%.2f', restaurant_lat), 'nan')
            || '_' || coalesce(printf('%.2f', restaurant_lon), 'nan'),
        '.-', 'pm'
    ) AS restaurant_id,
    dispatched.* EXCLUDE (order_id)
FROM {{source_csv_parse}} AS exported
LEFT JOIN dispatched ON exported.order_id = dispatched.order_id
