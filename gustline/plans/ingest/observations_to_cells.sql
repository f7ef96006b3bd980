WITH fields AS (
    SELECT poll_id, station_id, polled_at, obs_current.* FROM observations
), puts AS (
    SELECT
        poll_id, station_id, polled_at,
        unnest([
            'wind_mph', 'gust_mph', 'wind_degree', 'wind_dir', 'pressure_mb', 'temp_c', 'humidity'
        ]) AS qualifier,
        unnest([
            wind_mph::VARCHAR, gust_mph::VARCHAR, wind_degree::VARCHAR, wind_dir,
            pressure_mb::VARCHAR, temp_c::VARCHAR, humidity::VARCHAR
        ]) AS content
    FROM fields
)
SELECT
    station_id, strftime(timezone('Europe/London', polled_at), '%Y-%m-%d %H:%M:%S') AS row_key,
    'cf' AS cell_family, qualifier,
    regexp_replace(last(content ORDER BY polled_at, poll_id), '^nan$', 'NaN') AS cell_value
FROM puts
WHERE content IS NOT NULL
GROUP BY ALL
