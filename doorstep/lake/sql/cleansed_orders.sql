SELECT * EXCLUDE (distance_km, prep_time_min, delivery_time_min, is_late) FROM {{lake_batch_job}}
