SELECT
    count(*) AS total_rows,
    count(km) AS measured_rows,
    max(km) AS max_distance_km,
    count(*) FILTER (km > 500) AS over_500_rows,
    100 * over_500_rows / nullif(measured_rows, 0) AS over_500_pct,
    count(DISTINCT restaurant_key) FILTER (km > 500) AS over_500_restaurants,
    count(*) FILTER (km > 20) AS over_20_rows,
    100 * over_20_rows / nullif(measured_rows, 0) AS over_20_pct
FROM (SELECT restaurant_key, if(isnan(distance_km), NULL, distance_km) AS km FROM fact_order)
