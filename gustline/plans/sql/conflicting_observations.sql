-- uses: keyed_history
SELECT region, observed_at, count(*) AS n_rows, count(DISTINCT temp) AS n_values,
    min(temp) AS min_temp, max(temp) AS max_temp, arg_min(temp, doc_id) AS first_temp,
    arg_max(temp, doc_id) AS last_temp
FROM keyed_history WHERE isfinite(temp)
GROUP BY ALL HAVING n_values > 1
