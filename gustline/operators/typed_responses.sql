-- Each poll once, with the fields of its document. A number's JSON text casts; a quoted one fails.
SELECT
    poll_id, station_id, polled_at, http_status, latency_ms, body, doc,
    doc ->> '$.location.name' AS location_name,
    doc ->> '$.location.region' AS location_region,
    doc ->> '$.location.country' AS location_country,
    TRY_CAST((doc -> '$.location.lat') || '' AS DOUBLE) AS location_lat,
    TRY_CAST((doc -> '$.location.lon') || '' AS DOUBLE) AS location_lon,
    doc ->> '$.location.tz_id' AS location_tz_id,
    TRY_CAST(regexp_extract(doc -> '$.location.localtime_epoch', '^-?\d+$') AS BIGINT)
        AS location_localtime_epoch,
    doc ->> '$.location.localtime' AS location_localtime,
    TRY_CAST(regexp_extract(doc -> '$.current.last_updated_epoch', '^-?\d+$') AS BIGINT)
        AS last_updated_epoch,
    doc ->> '$.current.last_updated' AS last_updated,
    TRY_CAST((doc -> '$.current.temp_c') || '' AS DOUBLE) AS temp_c,
    TRY_CAST((doc -> '$.current.temp_f') || '' AS DOUBLE) AS temp_f,
    TRY_CAST(regexp_extract(doc -> '$.current.is_day', '^-?\d+$') AS INT) AS is_day,
    doc ->> '$.current.condition.text' AS condition_text,
    doc ->> '$.current.condition.icon' AS condition_icon,
    TRY_CAST(regexp_extract(doc -> '$.current.condition.code', '^-?\d+$') AS INT)
        AS condition_code,
    TRY_CAST((doc -> '$.current.wind_mph') || '' AS DOUBLE) AS wind_mph,
    TRY_CAST((doc -> '$.current.wind_kph') || '' AS DOUBLE) AS wind_kph,
    TRY_CAST(regexp_extract(doc -> '$.current.wind_degree', '^-?\d+$') AS INT) AS wind_degree,
    doc ->> '$.current.wind_dir' AS wind_dir,
    TRY_CAST((doc -> '$.current.pressure_mb') || '' AS DOUBLE) AS pressure_mb,
    TRY_CAST((doc -> '$.current.pressure_in') || '' AS DOUBLE) AS pressure_in,
    TRY_CAST((doc -> '$.current.precip_mm') || '' AS DOUBLE) AS precip_mm,
    TRY_CAST((doc -> '$.current.precip_in') || '' AS DOUBLE) AS precip_in,
    TRY_CAST(regexp_extract(doc -> '$.current.humidity', '^-?\d+$') AS INT) AS humidity,
    TRY_CAST(regexp_extract(doc -> '$.current.cloud', '^-?\d+$') AS INT) AS cloud,
    TRY_CAST((doc -> '$.current.feelslike_c') || '' AS DOUBLE) AS feelslike_c,
    TRY_CAST((doc -> '$.current.feelslike_f') || '' AS DOUBLE) AS feelslike_f,
    TRY_CAST((doc -> '$.current.vis_km') || '' AS DOUBLE) AS vis_km,
    TRY_CAST((doc -> '$.current.vis_miles') || '' AS DOUBLE) AS vis_miles,
    TRY_CAST((doc -> '$.current.uv') || '' AS DOUBLE) AS uv,
    TRY_CAST((doc -> '$.current.gust_mph') || '' AS DOUBLE) AS gust_mph,
    TRY_CAST((doc -> '$.current.gust_kph') || '' AS DOUBLE) AS gust_kph
FROM (
    SELECT DISTINCT *, CASE WHEN TRY(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM poll_responses
)
