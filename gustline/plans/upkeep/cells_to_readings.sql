WITH texts AS (
    SELECT
        station_id, decode(row_key) AS local_time, count(*) AS puts,
        arg_max(decode(cell_value), put_seq) FILTER (qualifier = 'wind_mph') AS wind,
        arg_max(decode(cell_value), put_seq) FILTER (qualifier = 'gust_mph') AS gust,
        arg_max(decode(cell_value), put_seq) FILTER (qualifier = 'humidity') AS damp
    FROM wind_cells
    WHERE cell_family = 'cf'
    GROUP BY ALL
)
SELECT
    station_id, local_time,
    TRY_CAST(regexp_extract(wind, '^-?\d+(\.\d+)?$') AS DOUBLE) AS wind_mph,
    TRY_CAST(regexp_extract(gust, '^-?\d+(\.\d+)?$') AS DOUBLE) AS gust_mph,
    TRY_CAST(regexp_extract(damp, '^-?\d+(\.\d+)?$') AS DOUBLE) AS humidity,
    if(wind_mph > 8 OR wind = 'NaN', 1, 0) AS is_alert,
    puts
FROM texts
