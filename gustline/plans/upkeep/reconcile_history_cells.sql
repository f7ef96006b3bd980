-- uses: visible_cells
WITH history_keys AS (
    SELECT station_id, local_time, list(wind_mph) AS winds
    FROM wind_history
    WHERE local_time IS NOT NULL AND wind_mph IS NOT NULL
    GROUP BY ALL
), cell_keys AS (
    SELECT
        station_id, decode(row_key) AS local_time,
        TRY_CAST(regexp_extract(decode(cell_value), '^(NaN|-?\d+(\.\d+)?)$') AS DOUBLE) AS wind
    FROM visible_cells
    WHERE cell_family = 'cf' AND qualifier = 'wind_mph'
)
SELECT
    coalesce(h.station_id, c.station_id) AS station_id,
    count(*) FILTER (list_contains(winds, wind)) AS agreeing,
    count(*) FILTER (h.local_time = c.local_time) - agreeing AS differing,
    count(*) FILTER (c.local_time IS NULL) AS history_only,
    count(*) FILTER (h.local_time IS NULL) AS cells_only
FROM history_keys h
FULL JOIN cell_keys c
    ON h.station_id IS NOT DISTINCT FROM c.station_id AND h.local_time = c.local_time
GROUP BY 1
