-- uses: station_distances
SELECT station_id AS site_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(metres), other_id) AS place,
    other_id AS neighbour_id, round(metres)::BIGINT AS distance_m
FROM station_distances
WHERE are_sites AND station_id <> other_id AND round(metres) <= 100000
QUALIFY place <= 3
