-- uses: items, keyed_history
SELECT reply_id, pos, items.region, forecast_at, temperature, count(temp) AS n_observations,
    avg(temp) AS observed_temp
FROM items
LEFT JOIN (SELECT DISTINCT region, dt, temp FROM keyed_history WHERE is_plausible) AS seen
    ON seen.region = items.region AND floor(dt / 900) = floor(epoch(forecast_at) / 900)
WHERE forecast_at IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
