-- uses: readings
-- The closed hours when all messages come in one batch, so that none is too late.
WITH usable AS (
    SELECT *, dt - dt % 3600 AS hour, max(dt) OVER () - 7200 AS watermark
    FROM readings
    WHERE region IS NOT NULL AND temp BETWEEN -90 AND 60
        AND dt BETWEEN 0 AND floor(epoch(sent_at)) + 300
)
SELECT region, to_timestamp(hour) AS hour_start, min(temp) AS min_temp, max(temp) AS max_temp,
    last(temp ORDER BY dt, temp) AS closing_temp,
    max(wind_gust) FILTER (wind_gust BETWEEN 0 AND 120) AS max_gust
FROM usable WHERE hour + 3600 <= watermark GROUP BY region, hour
