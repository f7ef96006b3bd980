SELECT * REPLACE (hex(payload) AS payload) FROM wind_messages
