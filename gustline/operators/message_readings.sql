-- The messages that name a station and carry a plausible wind.
-- uses: decoded_messages
SELECT * FROM decoded_messages WHERE station_id IS NOT NULL AND wind_mph BETWEEN 0 AND 200
