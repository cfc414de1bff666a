-- uses: points
WITH newest AS (
    SELECT * FROM points QUALIFY dt = max(dt) OVER (PARTITION BY region)
), forecasts AS (
    SELECT *, try_cast(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' AS forecast_at
    FROM stored_predictions
    WHERE isfinite(temperature)
        AND strftime(try_cast(timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp
)
SELECT newest.region, observed_at, temp, humidity, main, description, icon, forecast_at,
    temperature AS forecast_temp, max(dt) OVER () - dt > 1200 AS stale
FROM newest LEFT JOIN forecasts ON forecasts.region = newest.region AND forecast_at > observed_at
QUALIFY row_number() OVER (PARTITION BY newest.region ORDER BY forecast_at, prediction_id DESC) = 1
