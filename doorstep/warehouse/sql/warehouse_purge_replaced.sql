WITH loaded AS MATERIALIZED {{loadable_orders}},
counted(table_name, rows_before, rows_after) AS (
    SELECT 'dim_restaurant', (SELECT count(*) FROM dim_restaurant), count(DISTINCT restaurant_id)
    FROM loaded
    UNION ALL
    SELECT 'dim_driver', (SELECT count(*) FROM dim_driver), count(DISTINCT driver_id) FROM loaded
    UNION ALL
    SELECT 'dim_zone', (SELECT count(*) FROM dim_zone), count(DISTINCT city) FROM loaded
    UNION ALL
    SELECT 'dim_date', (SELECT count(*) FROM dim_date), count(DISTINCT (order_date, hour)) FROM loaded
    UNION ALL
    SELECT 'fact_order', (SELECT count(*) FROM fact_order), count(*) FROM loaded
)
SELECT *, rows_after AS rows_in_files FROM counted
