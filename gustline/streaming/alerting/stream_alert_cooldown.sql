-- uses: message_readings
WITH RECURSIVE high AS MATERIALIZED (
    SELECT
        *, epoch_us(broker_ts) AS us,
        row_number() OVER (PARTITION BY station_id ORDER BY arrival) AS n
    FROM message_readings
    WHERE wind_mph > 8
), alerts AS (
    SELECT station_id, n, us FROM high WHERE n = 1
    UNION ALL
    SELECT h.station_id, min(h.n), min(h.us)
    FROM alerts a
    JOIN high h ON h.station_id = a.station_id AND h.us >= a.us + 1800000000
    GROUP BY h.station_id
)
SELECT
    msg_partition, msg_offset, station_id, broker_ts, wind_mph,
    n - lag(n, 1, 0) OVER (PARTITION BY station_id ORDER BY n) - 1 AS muted_before
FROM alerts
JOIN high USING (station_id, n)
