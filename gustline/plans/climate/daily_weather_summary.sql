WITH kept AS (
    SELECT
        station_id, timezone('UTC', polled_at)::DATE AS poll_day,
        obs_current.wind_mph AS wind, obs_current.gust_mph AS gust, obs_current.wind_degree AS deg,
        nullif(obs_current.temp_c, 'NaN') AS temp_c,
        lower(trim(obs_current.condition.text, ' ')) AS sky,
        wind BETWEEN 1 AND 200 AND gust BETWEEN wind AND 300 AS gusty,
        wind BETWEEN 0 AND 200 AND deg BETWEEN 0 AND 360 AS directed
    FROM observations
    WHERE obs_current.last_updated_epoch IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, obs_current.last_updated_epoch
        ORDER BY polled_at DESC, poll_id DESC
    ) = 1
), daily AS (
    SELECT
        station_id, poll_day, count(*) AS refreshes,
        min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
        sum(gust) FILTER (gusty) / sum(wind) FILTER (gusty) AS gust_factor,
        sum(wind * sin(radians(deg))) FILTER (directed) AS east,
        sum(wind * cos(radians(deg))) FILTER (directed) AS north,
        first(sky ORDER BY alike DESC, sky) AS usual_sky
    FROM (SELECT *, count(sky) OVER (PARTITION BY station_id, poll_day, sky) AS alike FROM kept)
    GROUP BY station_id, poll_day
)
SELECT
    station_id, poll_day, refreshes, min_temp_c, max_temp_c, gust_factor,
    CASE
        WHEN sqrt(east * east + north * north) >= 0.01
        THEN floor(round((degrees(atan2(east, north)) + 360) % 360, 6) + 0.5)::INT % 360
    END AS mean_degree,
    usual_sky
FROM daily
