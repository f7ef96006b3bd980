WITH parts AS (
    SELECT
        *,
        regexp_extract(
            local_time, '^ *(\d{4}-\d\d-\d\d)[ T](\d|[01]\d|2[0-3])(:\d\d)(:\d\d)? *$',
            ['day', 'hour', 'minute', 'second']
        ) AS t
    FROM wind_history
)
SELECT
    station_id, wind_mph, local_time AS old_time,
    t.day || ' ' || lpad(t.hour, 2, '0') || t.minute || rpad(t.second, 3, ':00') AS new_time
FROM parts
WHERE new_time <> old_time AND new_time >= '0001' AND TRY_CAST(new_time AS TIMESTAMP) IS NOT NULL
