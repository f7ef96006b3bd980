-- uses: upserted_cells
SELECT concat(station_id, '|', row_key) AS store_key, cell_family, qualifier, cell_value
FROM upserted_cells
