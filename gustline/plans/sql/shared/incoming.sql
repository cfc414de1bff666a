-- uses: items
SELECT region, timestamp, count(*) AS n_items, arg_max_null(temperature, received) AS temperature,
    arg_min_null(model, received) AS model
FROM items WHERE timestamp IS NOT NULL
GROUP BY region, timestamp
