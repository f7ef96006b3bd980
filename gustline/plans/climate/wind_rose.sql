WITH used AS (
    SELECT DISTINCT poll_id, station_id, obs_current.wind_mph AS mph, obs_current.wind_degree AS deg
    FROM observations
    WHERE mph BETWEEN 0 AND 200 AND deg BETWEEN 0 AND 360
)
SELECT
    station_id,
    if(mph < 1, 'none', string_split(
        'N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' '
    )[round(deg / 22.5)::INT + 1]) AS sector,
    CASE
        WHEN mph < 1 THEN 'calm' WHEN mph <= 8 THEN 'light' WHEN mph <= 20 THEN 'high' ELSE 'severe'
    END AS band,
    count(*) AS polls,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM used
GROUP BY 1, 2, 3
