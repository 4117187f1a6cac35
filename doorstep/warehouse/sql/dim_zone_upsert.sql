SELECT *, false AS is_new FROM dim_zone
UNION ALL
SELECT
    (SELECT coalesce(max(zone_key), 0) FROM dim_zone) + row_number() OVER (ORDER BY city),
    city, true
FROM (SELECT city FROM {{loadable_orders}} EXCEPT SELECT city FROM dim_zone)
