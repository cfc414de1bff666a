-- The distance in metres between stations with a valid position, within a degree of latitude.
WITH placed AS (
    SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon,
        station_id = min(station_id) OVER (PARTITION BY latitude, longitude) AS names_site
    FROM stations WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90
        AND abs(longitude) <= 180
)
SELECT a.station_id, b.station_id AS other_id, a.names_site AND b.names_site AS are_sites,
    2 * 6371000 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ^ 2
        + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) AS metres
FROM placed AS a JOIN placed AS b ON abs(a.lat - b.lat) < radians(1)
