-- The bronze text table after two appends of the newest complete bronze snapshot.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM bronze_albums) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'bronze' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), b AS (
  SELECT * FROM bronze_albums WHERE snapshot_id = (SELECT s FROM s)
), t AS (
  SELECT coalesce(Posicao, '') AS Posicao, coalesce(Artista, '') AS Artista, coalesce(Album, '') AS Album,
         coalesce(Ano, '') AS Ano, coalesce(Entradas_nas_Paradas, '') AS Entradas_nas_Paradas FROM b
)
SELECT * FROM t UNION ALL SELECT * FROM t
