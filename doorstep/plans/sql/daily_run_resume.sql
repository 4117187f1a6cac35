WITH raw_orders AS {{ingest_csv_to_raw}},
deliveries AS {{loadable_orders}}
SELECT 'raw' AS dataset, count(*) AS row_count FROM raw_orders
UNION ALL SELECT unnest(['cleansed', 'curated']), count(*) FROM {{lake_batch_job}}
UNION ALL SELECT 'dim_restaurant', count(DISTINCT restaurant_id) FROM deliveries
UNION ALL SELECT 'dim_driver', count(DISTINCT driver_id) FROM deliveries
UNION ALL SELECT 'dim_zone', count(DISTINCT city) FROM deliveries
UNION ALL SELECT 'dim_date', count(DISTINCT (order_date, hour)) FROM deliveries
UNION ALL SELECT unnest(['fact_order', 'mart_distance_vs_time']), count(*) FROM deliveries
UNION ALL SELECT 'mart_delivery_summary', count(*) FROM {{summary_of_deliveries}}
