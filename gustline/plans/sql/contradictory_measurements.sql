-- uses: timed_history
WITH usable AS (
    SELECT doc_id, region, observed_at,
        CASE WHEN is_plausible THEN temp END AS t,
        CASE WHEN isfinite(dew_point) AND dew_point BETWEEN -90 AND 60 THEN dew_point END AS dew,
        CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS rh,
        isfinite(wind_gust + wind_speed) AND 0 <= wind_gust AND wind_gust < wind_speed
            AND wind_speed <= 120 AS weak_gust
    FROM timed_history
)
SELECT doc_id, region, observed_at, 'dew_point_above_temp' AS contradiction
FROM usable WHERE dew > t + 0.5
UNION ALL
SELECT doc_id, region, observed_at, 'humidity_off_dew_point' FROM usable
WHERE abs(rh - 100 * exp(17.62 * dew / (243.12 + dew) - 17.62 * t / (243.12 + t))) > 10
UNION ALL
SELECT doc_id, region, observed_at, 'gust_below_wind' FROM usable WHERE weak_gust
