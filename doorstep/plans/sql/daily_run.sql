WITH raw_orders AS {{ingest_csv_to_raw}},
deliveries AS {{loadable_orders}}
SELECT * FROM {{summary_of_deliveries}}
