-- Every history row, with its time if that is a real one in the producer's form.
SELECT
    *,
    CASE
        WHEN regexp_full_match(local_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            AND local_time >= '0001'
        THEN TRY_CAST(local_time AS TIMESTAMP)
    END AS reading_time
FROM wind_history
