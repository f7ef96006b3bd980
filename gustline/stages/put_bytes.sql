-- uses: wind_puts
SELECT msg_partition, msg_offset, hex(row_key) AS key_hex, hex(cell_value) AS value_hex
FROM wind_puts
