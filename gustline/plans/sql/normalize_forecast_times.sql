-- uses: items
WITH forecasts AS (
    SELECT region, timestamp, temperature, model, [0, prediction_id] AS rank FROM stored_predictions
    UNION ALL
    SELECT region, timestamp, temperature, model, [1, received] FROM items
), parts AS (
    SELECT *, unnest(regexp_extract(timestamp,
        '^ *(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))? *$',
        ['day', 'clock', 'seconds', 'sign', 'zone_hours', 'zone_minutes']))
    FROM forecasts
), timed AS (
    SELECT *,
        coalesce(60 * try_cast(zone_hours AS INT) + try_cast(zone_minutes AS INT), 0) AS minutes,
        try_cast(day || ' ' || clock || coalesce(nullif(seconds, ''), ':00') AS TIMESTAMP)
            - to_minutes(if(sign = '-', -minutes, minutes)) AS instant
    FROM parts
)
SELECT region, instant AT TIME ZONE 'UTC' AS forecast_at, instant::DATE AS forecast_date,
    last(if(isfinite(temperature), temperature, NULL) ORDER BY rank) AS temperature,
    first(model ORDER BY rank) AS model, count(*) AS n_forecasts,
    count(DISTINCT timestamp) AS n_spellings
FROM timed WHERE instant IS NOT NULL AND minutes <= 1080 AND day >= '0001' GROUP BY region, instant
