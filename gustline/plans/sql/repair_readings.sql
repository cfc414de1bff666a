-- uses: parsed_messages
-- A cut message is read up to the last closing brace after which a bracket makes it valid.
WITH closed AS (
    SELECT feed_id, msg_offset, sent_at, elements,
        string_split(if(elements IS NULL, decode(msg_value, 'replace'), ''), '}') AS pieces,
        list_filter(
            list_transform(range(1, len(pieces)),
                lambda n: try_cast(array_to_string(pieces[:n], '}') || '}]' AS JSON)),
            lambda prefix: prefix IS NOT NULL)[-1] AS rest
    FROM parsed_messages
), rescued AS (
    SELECT feed_id, msg_offset, sent_at, elements IS NULL AS was_cut,
        coalesce(elements, json_extract(rest, '$[*]')) AS readings
    FROM closed
    WHERE elements IS NOT NULL OR list_has_all(['OBJECT', 'NULL'], json_type(rest, '$[*]'))
), typed AS (
    SELECT *,
        list_transform(
            json_extract(reading, ['data_dt', 'data_sunrise', 'data_sunset', 'data_humidity',
                'data_pressure', 'data_visibility', 'data_wind_deg']),
            lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v::VARCHAR AS BIGINT) END
        ) AS ints,
        list_transform(
            json_extract(reading, ['data_temp', 'data_feels_like', 'data_dew_point', 'data_uvi',
                'data_wind_gust', 'data_wind_speed', 'lat', 'lon']),
            lambda v: try_cast(v::VARCHAR AS DOUBLE)
        ) AS doubles,
        json_extract_string(reading, ['region_name', 'timezone', 'data_weather_main',
            'data_weather_description', 'data_weather_icon']) AS texts
    FROM (
        SELECT *, generate_subscripts(readings, 1) - 1 AS pos, unnest(readings) AS reading
        FROM rescued
    )
), mended AS (
    SELECT *,
        list_transform(doubles[:3], lambda t: if(t BETWEEN 183.15 AND 333.15, t - 273.15, t)) AS temps,
        list_transform(ints[:3], lambda t: strftime(
            make_timestamp(1000000 * try_cast(if(t > 2147483647, t // 1000, t) AS INT)::BIGINT),
            '%Y-%m-%d %H:%M:%S')) AS times,
        len(list_filter(ints[:3], lambda t: t BETWEEN 2147483648 AND 2147483647999)) > 0
            AS in_milliseconds,
        len(list_filter(doubles[:3], lambda t: t BETWEEN 183.15 AND 333.15)) > 0 AS in_kelvin
    FROM typed
)
SELECT feed_id, msg_offset, sent_at, pos, temps[3] AS dew_point, temps[2] AS feels_like,
    try_cast(ints[4] AS INT) AS humidity, try_cast(ints[5] AS INT) AS pressure,
    times[2] AS sunrise, times[3] AS sunset, temps[1] AS temp, doubles[4] AS uvi,
    try_cast(ints[6] AS INT) AS visibility, texts[4] AS description, texts[3] AS main,
    try_cast(ints[7] AS INT) AS wind_deg, doubles[5] AS wind_gust, doubles[6] AS wind_speed,
    doubles[7] AS lat, doubles[8] AS lon, texts[1] AS region, texts[2] AS timezone,
    texts[5] AS icon, times[1] AS timestamp, was_cut, in_milliseconds, in_kelvin
FROM mended
WHERE region IS NOT NULL AND times[1] IS NOT NULL AND (was_cut OR in_milliseconds OR in_kelvin)
