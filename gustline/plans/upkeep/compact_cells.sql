SELECT
    put_seq, station_id, decode(c.row_key) AS row_key, cell_family, qualifier,
    decode(cell_value) AS cell_value,
    row_number() OVER (
        PARTITION BY station_id, c.row_key, cell_family, qualifier ORDER BY put_seq DESC
    )::INT AS version_no
FROM wind_cells c
QUALIFY version_no <= 2
