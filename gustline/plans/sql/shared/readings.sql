-- uses: parsed_messages
WITH listed AS (
    SELECT feed_id, msg_offset, sent_at, generate_subscripts(elements, 1) - 1 AS pos,
        unnest(elements) AS reading
    FROM parsed_messages
), typed AS (
    SELECT *,
        list_transform(
            json_extract(reading, ['data_dt', 'data_sunrise', 'data_sunset', 'data_humidity',
                'data_pressure', 'data_visibility', 'data_wind_deg']),
            lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v::VARCHAR AS INT) END
        )::BIGINT[] AS ints,
        list_transform(
            json_extract(reading, ['data_temp', 'data_feels_like', 'data_dew_point', 'data_uvi',
                'data_wind_gust', 'data_wind_speed', 'lat', 'lon']),
            lambda v: try_cast(v::VARCHAR AS DOUBLE)
        ) AS doubles,
        json_extract_string(reading, ['region_name', 'timezone', 'data_weather_main',
            'data_weather_description', 'data_weather_icon']) AS texts
    FROM listed
)
SELECT feed_id, msg_offset, sent_at, pos, reading,
    ints[1] AS dt, ints[2] AS sunrise, ints[3] AS sunset, ints[4] AS humidity,
    ints[5] AS pressure, ints[6] AS visibility, ints[7] AS wind_deg,
    doubles[1] AS temp, doubles[2] AS feels_like, doubles[3] AS dew_point, doubles[4] AS uvi,
    doubles[5] AS wind_gust, doubles[6] AS wind_speed, doubles[7] AS lat, doubles[8] AS lon,
    texts[1] AS region, texts[2] AS timezone, texts[3] AS main, texts[4] AS description,
    texts[5] AS icon,
    row_number() OVER (ORDER BY sent_at, feed_id, msg_offset, pos) AS received
FROM typed
