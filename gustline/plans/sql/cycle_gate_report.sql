-- uses: answers
SELECT cycle_id, feed_id, count(DISTINCT station_id) AS n_stations,
    count(*) FILTER (outcome <> 'ok') AS n_failed_calls,
    count(*) FILTER (pair_ok) AS n_readings,
    CASE WHEN n_readings < 26 THEN 'too_few' WHEN n_readings > 26 THEN 'too_many'
        ELSE 'published' END AS verdict,
    min(station_id) FILTER (outcome <> 'ok') AS first_failed_station
FROM poll_cycles LEFT JOIN answers USING (cycle_id, feed_id)
GROUP BY cycle_id, feed_id
