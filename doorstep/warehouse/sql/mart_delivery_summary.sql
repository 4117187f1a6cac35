WITH deliveries AS {{placed_facts}}
SELECT * FROM {{summary_of_deliveries}}
