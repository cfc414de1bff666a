-- uses: station_distances
WITH RECURSIVE reached (origin, station_id) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT origin, other_id FROM reached JOIN station_distances USING (station_id)
    WHERE metres <= 2000
)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_stations,
    count(DISTINCT feed_id) OVER (PARTITION BY group_id) AS n_feeds
FROM (SELECT station_id, min(origin) AS group_id FROM reached GROUP BY station_id)
JOIN stations USING (station_id)
