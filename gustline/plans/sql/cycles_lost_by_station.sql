-- uses: answers
WITH polls AS (
    SELECT *, 2 * sum(pair_ok::INT) OVER (PARTITION BY cycle_id) AS n_readings
    FROM answers WHERE slot = 0
)
SELECT station_id, feed_id, count(*) AS n_cycles,
    count(*) FILTER (NOT pair_ok) AS n_failed,
    count(*) FILTER (NOT pair_ok AND n_readings < 26) AS n_dropped,
    count(*) FILTER (NOT pair_ok AND n_readings = 24) AS n_sole_cause
FROM polls GROUP BY station_id, feed_id
