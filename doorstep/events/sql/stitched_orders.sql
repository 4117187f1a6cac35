WITH winners AS {{latest_events}}
SELECT * EXCLUDE (stretch) FROM {{orders_from_winners}}
