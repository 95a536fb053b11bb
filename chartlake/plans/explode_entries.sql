-- Entry tokens of the newest complete bronze snapshot before de-duplication.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM bronze_albums) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'bronze' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), b AS (
  SELECT * FROM bronze_albums WHERE snapshot_id = (SELECT s FROM s)
)
SELECT b.snapshot_id, b.page_ord, b.row_ord, CAST(u.o - 1 AS INTEGER) AS tok_ord,
       b.Posicao, b.Artista, b.Album, b.Ano, u.t AS Entrada_Parada
FROM b, ws, unnest(string_split(trim(b.Entradas_nas_Paradas, ws.w), ',')) WITH ORDINALITY AS u(t, o)
WHERE b.Entradas_nas_Paradas IS NOT NULL
