-- uses: keyed_history
SELECT region, observed_at, observed_at::DATE AS obs_date, doc_id,
    count(*) OVER copies AS n_copies,
    CASE WHEN isfinite(dew_point) THEN dew_point END AS dew_point,
    CASE WHEN isfinite(feels_like) THEN feels_like END AS feels_like,
    humidity, pressure,
    CASE WHEN strftime(try_cast(sunrise AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = sunrise
        THEN try_cast(sunrise AS TIMESTAMP) AT TIME ZONE 'UTC' END AS sunrise,
    CASE WHEN strftime(try_cast(sunset AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = sunset
        THEN try_cast(sunset AS TIMESTAMP) AT TIME ZONE 'UTC' END AS sunset,
    CASE WHEN isfinite(temp) THEN temp END AS temp,
    CASE WHEN isfinite(uvi) THEN uvi END AS uvi,
    visibility, description, main, wind_deg,
    CASE WHEN isfinite(wind_gust) THEN wind_gust END AS wind_gust,
    CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
    CASE WHEN isfinite(lat) THEN lat END AS lat,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    timezone, icon
FROM keyed_history
WINDOW copies AS (PARTITION BY region, dt)
QUALIFY doc_id = max(doc_id) OVER copies
