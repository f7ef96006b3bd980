-- uses: station_distances
SELECT
    station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(metres), other_id)::INT AS place,
    other_id AS neighbour_id, round(metres)::BIGINT AS distance_m
FROM station_distances
WHERE metres <= 50000
QUALIFY place <= 3
