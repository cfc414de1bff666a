-- uses: keyed_history
SELECT prediction_id, region, timestamp, temperature, model,
    CASE WHEN (strftime(forecast_at, '%Y-%m-%d %H:%M:%S') = timestamp) IS NOT TRUE THEN 'invalid'
        WHEN prediction_id < max(prediction_id) OVER (PARTITION BY region, timestamp)
            THEN 'duplicate'
        WHEN observed_dt - epoch(forecast_at) > 3 * 3600 THEN 'expired'
        ELSE 'kept' END AS fate
FROM (SELECT *, try_cast(timestamp AS TIMESTAMP) AS forecast_at FROM stored_predictions)
LEFT JOIN (SELECT region, max(dt) AS observed_dt FROM keyed_history GROUP BY region) USING (region)
