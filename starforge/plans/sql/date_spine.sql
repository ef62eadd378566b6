SELECT unnest(generate_series("first", "last", INTERVAL 1 DAY))::DATE AS date FROM date_bounds
