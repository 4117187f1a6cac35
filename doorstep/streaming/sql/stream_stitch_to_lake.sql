SELECT * FROM {{stitch_orders_backfill}}
