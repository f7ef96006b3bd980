SELECT
    station_id,
    'https://weather.example.com/current.json?q='
        || replace(replace(replace(url_encode(city), '%20', '+'), '%2A', '*'), '~', '%7E') AS url
FROM stations
