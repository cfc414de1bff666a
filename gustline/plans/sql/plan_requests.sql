-- uses: requests
-- DuckDB prints doubles from 0.0001 upwards in the plain form that the URLs need.
SELECT cycle_id, station_id, slot, dt,
    CASE WHEN isfinite(latitude) AND isfinite(longitude)
        THEN 'https://weather.example/history?lat=' || latitude || '&lon=' || longitude
            || '&units=metric&dt=' || dt END AS url
FROM requests
