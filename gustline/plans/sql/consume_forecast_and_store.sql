-- uses: readings
WITH series AS (
    SELECT *, max(dt) OVER (PARTITION BY feed_id, msg_offset, region) AS last_dt FROM readings
    WHERE region IS NOT NULL AND dt IS NOT NULL AND temp IS NOT NULL
), lines AS (
    SELECT region, last_dt, min(received) AS received, avg(dt - last_dt) AS x, avg(temp) AS y,
        CASE WHEN min(dt) < last_dt THEN regr_slope(temp, dt - last_dt) ELSE 0 END AS slope
    FROM series GROUP BY feed_id, msg_offset, region, last_dt
), winners AS (
    SELECT region, make_timestamp((last_dt + ahead) * 1000000)::VARCHAR AS timestamp,
        arg_max(y + slope * (ahead - x), received) AS temperature
    FROM (SELECT *, unnest([900, 1800, 2700, 3600]) AS ahead FROM lines)
    GROUP BY ALL
)
SELECT prediction_id, region, timestamp,
    coalesce(winners.temperature, stored_predictions.temperature) AS temperature,
    CASE WHEN prediction_id IS NULL THEN 'trend' ELSE model END AS model
FROM stored_predictions FULL JOIN winners USING (region, timestamp)
