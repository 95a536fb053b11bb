-- Bronze rows stored two or more times, with their number of copies.
SELECT snapshot_id, page_ord, row_ord, count(*) AS copies
FROM bronze_albums
GROUP BY snapshot_id, page_ord, row_ord, Posicao, Artista, Album, Ano, Entradas_nas_Paradas
HAVING count(*) >= 2
