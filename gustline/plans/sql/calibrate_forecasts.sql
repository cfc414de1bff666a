-- uses: scored_items
WITH regions AS (
    SELECT region, arg_max(reply_id, received) AS reply_id, count(observed) AS n_errors,
        list_sort(list(observed - temperature), 'ASC', 'NULLS LAST') AS errors
    FROM scored_items GROUP BY region HAVING n_errors >= 10
)
SELECT region, pos, forecast_at, temperature, n_errors,
    temperature + errors[(n_errors * 10 + 99) // 100] AS low,
    temperature + errors[(n_errors * 50 + 99) // 100] AS corrected,
    temperature + errors[(n_errors * 90 + 99) // 100] AS high
FROM scored_items JOIN regions USING (region, reply_id)
