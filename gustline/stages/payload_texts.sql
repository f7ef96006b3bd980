SELECT DISTINCT msg_partition, msg_offset, TRY(decode(payload)) AS payload FROM wind_messages
