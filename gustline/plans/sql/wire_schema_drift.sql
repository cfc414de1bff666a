-- uses: readings
WITH members AS (
    SELECT feed_id, sent_at, member.key AS field_name, member.value,
        CASE member.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list'
            ELSE lower(member.type) END AS kind,
        CASE WHEN field_name IN ('data_dt', 'data_sunrise', 'data_sunset', 'data_clouds',
                'data_humidity', 'data_pressure', 'data_visibility', 'data_weather_id',
                'data_wind_deg', 'timezone_offset') THEN 'int'
            WHEN field_name IN ('data_temp', 'data_feels_like', 'data_dew_point', 'data_uvi',
                'data_wind_gust', 'data_wind_speed', 'lat', 'lon') THEN 'double'
            WHEN field_name IN ('region_name', 'timezone', 'data_weather_main',
                'data_weather_description', 'data_weather_icon') THEN 'string' END AS declared_type
    FROM readings, json_each(reading) AS member
    WHERE member.key IS NOT NULL
    QUALIFY member.id = max(member.id) OVER (PARTITION BY received, member.key)
)
SELECT field_name, kind, declared_type IS NOT NULL AS declared, count(*) AS n_values,
    count(*) FILTER (kind <> 'null' AND CASE declared_type
        WHEN 'int' THEN kind <> 'integer' OR try_cast(value::VARCHAR AS INT) IS NULL
        WHEN 'double' THEN kind NOT IN ('integer', 'decimal')
        WHEN 'string' THEN false
        ELSE true END) AS n_lost,
    count(DISTINCT feed_id) AS n_feeds, min(sent_at) AS first_sent_at
FROM members GROUP BY ALL
