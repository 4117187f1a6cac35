SELECT * FROM {{judged_orders}} WHERE reasons <> ''
