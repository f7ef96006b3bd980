-- The last put of each cell.
SELECT * FROM wind_cells
QUALIFY put_seq = max(put_seq) OVER (PARTITION BY station_id, row_key, cell_family, qualifier)
