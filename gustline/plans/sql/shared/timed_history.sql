-- Every stored row, with its timestamp as an instant and as epoch seconds; null unless valid.
-- `isfinite` is needed because DuckDB trusts Parquet statistics, which leave out NaN.
SELECT *, epoch(observed_at)::BIGINT AS dt,
    isfinite(temp) AND temp BETWEEN -90 AND 60 AS is_plausible,
    isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS is_placed
FROM (
    SELECT *,
        CASE WHEN strftime(try_cast(timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = timestamp
            THEN try_cast(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' END AS observed_at
    FROM weather_history
)
