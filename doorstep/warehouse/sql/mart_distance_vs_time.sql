SELECT distance_km, delivery_time_min, is_late FROM {{loadable_orders}}
