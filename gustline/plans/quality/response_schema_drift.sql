-- uses: typed_responses
WITH RECURSIVE walked AS (
    SELECT poll_id, polled_at, NULL::VARCHAR AS field_path, doc::JSON AS node
    FROM typed_responses
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT poll_id, polled_at, concat_ws('.', field_path, member.key), member.value
    FROM (SELECT * FROM walked WHERE json_type(node) = 'OBJECT') w, json_each(w.node) member
), typed AS (
    SELECT
        *,
        CASE coalesce(json_type(node), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS json_type,
        CASE
            WHEN field_path SIMILAR TO 'location\.(name|region|country|tz_id|localtime)'
                OR field_path SIMILAR TO 'current\.(last_updated|wind_dir|condition\.(text|icon))'
            THEN 'string'
            WHEN field_path SIMILAR TO 'location\.(lat|lon|localtime_epoch)'
                OR field_path SIMILAR TO 'current\.(last_updated_epoch|is_day|condition\.code)'
                OR field_path SIMILAR TO 'current\.((temp|feelslike)_[cf]|(wind|gust)_[mk]ph)'
                OR field_path SIMILAR TO 'current\.(pressure_(mb|in)|precip_(mm|in))'
                OR field_path SIMILAR TO 'current\.(wind_degree|humidity|cloud|vis_(km|miles)|uv)'
            THEN 'number'
        END AS wanted
    FROM walked
    WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
)
SELECT
    field_path, json_type, count(DISTINCT poll_id) AS polls,
    min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    CASE
        WHEN wanted IS NULL THEN 'unknown'
        WHEN json_type IN ('null', wanted) THEN 'expected'
        ELSE 'mistyped'
    END AS verdict
FROM typed
GROUP BY field_path, json_type, wanted
