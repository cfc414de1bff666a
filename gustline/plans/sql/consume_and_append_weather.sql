-- uses: readings
SELECT feed_id, msg_offset, pos, dew_point, feels_like, humidity, pressure,
    make_timestamp(sunrise * 1000000)::VARCHAR AS sunrise,
    make_timestamp(sunset * 1000000)::VARCHAR AS sunset,
    temp, uvi, visibility, description, main, wind_deg, wind_gust, wind_speed, lat, lon, region,
    timezone, icon, make_timestamp(dt * 1000000)::VARCHAR AS timestamp
FROM readings
