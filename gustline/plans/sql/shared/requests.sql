SELECT cycle_id, feed_id, station_id, name, latitude, longitude, slot,
    floor(epoch(started_at))::BIGINT - 660 * slot AS dt
FROM (SELECT *, unnest([0, 1]) AS slot FROM poll_cycles JOIN stations USING (feed_id))
