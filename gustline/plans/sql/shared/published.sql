-- uses: answers, flat_fields
WITH sent AS (
    SELECT *, row_number() OVER (PARTITION BY cycle_id ORDER BY station_id, slot) - 1 AS pos
    FROM answers WHERE pair_ok
    QUALIFY count(*) OVER (PARTITION BY cycle_id) = 26
)
SELECT cycle_id, feed_id, pos,
    1 + count(*) FILTER (flat_key <> 'region_name') AS n_keys,
    name AS region_name,
    max(try_cast(value AS INT))
        FILTER (flat_key = 'data_dt' AND json_type(value) LIKE '%BIGINT') AS data_dt,
    max(try_cast(value::VARCHAR AS DOUBLE)) FILTER (flat_key = 'data_temp') AS data_temp,
    max(value ->> '$') FILTER (flat_key = 'data_weather_icon') AS data_weather_icon
FROM sent LEFT JOIN flat_fields USING (body)
GROUP BY cycle_id, feed_id, pos, name
