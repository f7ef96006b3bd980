-- uses: wind_puts, decoded_messages
SELECT p.station_id, row_key, cell_family, qualifier, arg_max(cell_value, arrival) AS cell_value
FROM wind_puts p
JOIN decoded_messages USING (msg_partition, msg_offset)
GROUP BY ALL
