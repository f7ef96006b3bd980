-- uses: decoded_messages
SELECT msg_partition, msg_offset, readable, wind_mph, local_time FROM decoded_messages
