-- uses: readings
SELECT station_id, stations.feed_id, name, max(sent_at) AS last_seen,
    to_timestamp(max(dt)) AS last_observed_at,
    CASE WHEN max(sent_at) IS NULL THEN 'never'
        WHEN max(sent_at) + INTERVAL 1200 SECOND < (SELECT max(sent_at) FROM topic_messages)
            THEN 'silent'
        ELSE 'fresh' END AS state
FROM stations LEFT JOIN readings ON readings.feed_id = stations.feed_id AND region = name
GROUP BY station_id, stations.feed_id, name
