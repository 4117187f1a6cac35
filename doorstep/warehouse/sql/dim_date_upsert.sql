SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT
    (SELECT coalesce(max(date_key), 0) FROM dim_date)
        + row_number() OVER (ORDER BY order_date, hour),
    order_date, hour, day_of_week, true
FROM (SELECT DISTINCT ON (order_date, hour) * FROM {{loadable_orders}} ORDER BY order_id)
ANTI JOIN dim_date USING (order_date, hour)
