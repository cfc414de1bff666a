-- uses: timed_history
WITH RECURSIVE marks AS (
    SELECT DISTINCT floor(dt / 3600)::BIGINT AS hour, floor(2 * lat)::INT AS lat_index,
        (floor(2 * lon)::INT + 360) % 720 - 360 AS lon_index, region
    FROM timed_history
    WHERE dt IS NOT NULL AND is_placed
        AND lower(trim(main, ' ')) IN ('drizzle', 'rain', 'thunderstorm')
), cells AS (
    SELECT *, row_number() OVER (ORDER BY hour, lat_index, lon_index) AS cell
    FROM (SELECT DISTINCT hour, lat_index, lon_index FROM marks)
), touches AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM cells AS a JOIN cells AS b
        ON b.hour BETWEEN a.hour - 1 AND a.hour + 1 AND abs(a.lat_index - b.lat_index) <= 1
            AND abs(a.lon_index - b.lon_index) IN (0, 1, 719)
), reached (origin, cell) AS (
    -- Only a cell that touches no lesser one can be the least of its system.
    SELECT cell, cell FROM touches GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touches USING (cell)
)
SELECT to_timestamp(min(hour) * 3600) AS first_hour, arg_min(lat_index, cell) AS lat_index,
    arg_min(lon_index, cell) AS lon_index, to_timestamp(max(hour) * 3600) AS last_hour,
    count(DISTINCT cell) AS n_cells, count(DISTINCT region) AS n_regions
FROM (SELECT cell, min(origin) AS least_cell FROM reached GROUP BY cell)
JOIN cells USING (cell) JOIN marks USING (hour, lat_index, lon_index)
GROUP BY least_cell
