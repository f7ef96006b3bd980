-- uses: visible_cells
SELECT
    concat(station_id, '|', decode(row_key)) AS store_key, cell_family, qualifier,
    hex(cell_value) AS value_hex
FROM visible_cells
