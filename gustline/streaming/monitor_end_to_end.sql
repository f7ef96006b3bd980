-- uses: stamped_readings
WITH marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY station_id, slot ORDER BY polled_at DESC, poll_id DESC
        ) = 1 AS ends_batch,
        slot = min(slot) OVER (PARTITION BY station_id, local_time) AS in_history,
        wind_mph IS NOT NULL AND row_number() OVER (
            PARTITION BY station_id, local_time, wind_mph IS NULL
            ORDER BY polled_at DESC, poll_id DESC
        ) = 1 AS in_cells
    FROM (SELECT *, floor(epoch(polled_at) / 5) AS slot FROM stamped_readings)
)
SELECT
    station_id,
    count(*) AS messages,
    count(*) FILTER (ends_batch AND wind_mph > 8) AS alerts,
    count(*) FILTER (in_history) AS history_rows,
    count(*) FILTER (in_history AND wind_mph > 8) AS flagged_rows,
    count(*) FILTER (in_cells) AS cells,
    sum(wind_mph) FILTER (in_cells) AS cell_wind_sum
FROM marked
GROUP BY station_id
