-- uses: incoming
SELECT region, timestamp, n_items, incoming.temperature AS new_temperature,
    count(prediction_id) AS n_stored,
    arg_min_null(held.temperature, prediction_id) AS old_temperature,
    CASE WHEN n_stored = 0 THEN 'insert'
        WHEN bool_and(held.temperature IS NOT DISTINCT FROM incoming.temperature) THEN 'unchanged'
        ELSE 'update' END AS action
FROM incoming LEFT JOIN stored_predictions AS held USING (region, timestamp)
GROUP BY region, timestamp, n_items, incoming.temperature
