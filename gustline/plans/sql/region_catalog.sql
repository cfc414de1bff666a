-- uses: timed_history
SELECT region, count(*) AS n_rows, min(observed_at) AS first_at, max(observed_at) AS last_at,
    arg_min(lat, doc_id) FILTER (placed) AS lat, arg_min(lon, doc_id) FILTER (placed) AS lon,
    count(DISTINCT (lat, lon)) FILTER (placed) AS n_positions
FROM (SELECT *, isfinite(lat) AND isfinite(lon) AS placed FROM timed_history)
GROUP BY region
