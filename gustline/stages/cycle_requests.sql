-- uses: build_request_urls
SELECT station_id, url
FROM build_request_urls
JOIN stations USING (station_id)
WHERE trim(city, ' ') <> ''
