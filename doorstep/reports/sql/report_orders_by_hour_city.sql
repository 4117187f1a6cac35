SELECT hour, city, count(*) AS order_count
FROM {{placed_facts}}
GROUP BY ALL
ORDER BY hour NULLS LAST, city
