-- uses: answers, flat_fields
WITH counted AS (
    SELECT *, count(*) FILTER (pair_ok) OVER (PARTITION BY cycle_id) AS n_readings FROM answers
)
SELECT cycle_id, station_id, slot,
    CASE WHEN NOT pair_ok THEN 'pair_failed' WHEN n_readings < 26 THEN 'too_few'
        ELSE 'too_many' END AS reason,
    name AS region,
    max(strftime(TIMESTAMP '1970-01-01' + to_seconds(try_cast(value AS INT)), '%Y-%m-%d %H:%M:%S'))
        FILTER (flat_key = 'data_dt' AND json_type(value) LIKE '%BIGINT') AS timestamp,
    max(try_cast(value::VARCHAR AS DOUBLE)) FILTER (flat_key = 'data_temp') AS temp,
    max(value ->> '$') FILTER (flat_key = 'data_weather_main') AS main
FROM counted LEFT JOIN flat_fields USING (body)
WHERE outcome = 'ok' AND NOT (pair_ok AND n_readings = 26)
GROUP BY ALL
