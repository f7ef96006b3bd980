-- Each message once, with the fields of its payload, its flag and its batch.
SELECT
    msg_partition, msg_offset, station_id, broker_ts, payload,
    doc IS NOT NULL AS readable,
    CASE
        WHEN (doc ->> '$.wind_mph') = 'NaN' THEN 'NaN'::DOUBLE
        ELSE TRY_CAST((doc -> '$.wind_mph') || '' AS DOUBLE)
    END AS wind_mph,
    doc ->> '$.localtime' AS local_time,
    CASE
        WHEN regexp_full_match(local_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            AND local_time >= '0001'
        THEN TRY_CAST(local_time AS TIMESTAMP)
    END AS reading_time,
    CASE WHEN wind_mph > 8 THEN 1 ELSE 0 END AS is_alert,
    floor(epoch(broker_ts) / 5)::BIGINT AS batch_id,
    row_number() OVER (ORDER BY broker_ts, msg_partition, msg_offset) AS arrival
FROM (
    SELECT DISTINCT
        *, decode(payload, 'ignore') AS content,
        if(encode(content) = payload AND TRY(json_type(content)) = 'OBJECT', content, NULL) AS doc
    FROM wind_messages
)
