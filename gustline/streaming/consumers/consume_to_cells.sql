-- uses: visible_cells, upserted_cells
SELECT * FROM upserted_cells
UNION ALL
SELECT station_id, decode(row_key), cell_family, qualifier, decode(cell_value)
FROM visible_cells v
ANTI JOIN upserted_cells u
    ON u.station_id IS NOT DISTINCT FROM v.station_id AND encode(u.row_key) = v.row_key
    AND u.cell_family = v.cell_family AND u.qualifier = v.qualifier
