SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY station_id) - 1 AS list_pos, name,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    count(*) OVER (PARTITION BY feed_id) AS list_size,
    CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'no_name'
        WHEN (isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)
            IS NOT TRUE THEN 'bad_position'
        WHEN station_id > min(station_id) OVER (PARTITION BY feed_id, name) THEN 'repeated_name'
    END AS problem
FROM stations
