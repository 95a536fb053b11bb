-- Silver values longer than 255 code points, one row per row and column.
SELECT snapshot_id, page_ord, row_ord, tok_ord, 'Posicao' AS column_name, CAST(length(Posicao) AS INTEGER) AS length
FROM silver_entries WHERE length(Posicao) > 255
UNION ALL
SELECT snapshot_id, page_ord, row_ord, tok_ord, 'Artista' AS column_name, CAST(length(Artista) AS INTEGER) AS length
FROM silver_entries WHERE length(Artista) > 255
UNION ALL
SELECT snapshot_id, page_ord, row_ord, tok_ord, 'Album' AS column_name, CAST(length(Album) AS INTEGER) AS length
FROM silver_entries WHERE length(Album) > 255
UNION ALL
SELECT snapshot_id, page_ord, row_ord, tok_ord, 'Ano' AS column_name, CAST(length(Ano) AS INTEGER) AS length
FROM silver_entries WHERE length(Ano) > 255
UNION ALL
SELECT snapshot_id, page_ord, row_ord, tok_ord, 'Entrada_Parada' AS column_name, CAST(length(Entrada_Parada) AS INTEGER) AS length
FROM silver_entries WHERE length(Entrada_Parada) > 255
