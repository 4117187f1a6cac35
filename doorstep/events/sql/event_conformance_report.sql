SELECT
    (SELECT count(*) FROM order_messages) AS total_messages,
    (SELECT count(*) FROM {{decoded_messages}} WHERE NOT well_formed) AS format_errors,
    count(*) AS orders_seen,
    count(*) FILTER (verdict = 'complete') AS complete_orders,
    count(*) FILTER (verdict <> 'complete') AS incomplete_orders,
    count(*) FILTER (verdict = 'wrong') AS wrong_orders,
    coalesce(list(order_id ORDER BY first_offset) FILTER (verdict = 'wrong'), [])[:5]
        AS first_wrong_ids
FROM {{event_sequences}}
