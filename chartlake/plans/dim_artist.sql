-- Artist dimension of the newest complete silver snapshot, keys in first-seen order.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
),
art AS (
  SELECT row_number() OVER (ORDER BY page_ord, row_ord, tok_ord) AS artista_id, Artista AS nome_artista
  FROM (SELECT *, row_number() OVER (PARTITION BY Artista ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r)
  WHERE rn = 1
), alb0 AS (
  SELECT row_number() OVER (ORDER BY page_ord, row_ord, tok_ord) AS album_id, Album, Artista, Ano
  FROM (SELECT *, row_number() OVER (PARTITION BY Album, Artista, Ano ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r)
  WHERE rn = 1
), alb AS (
  SELECT a.album_id, a.Album AS nome_album, t.artista_id, a.Artista AS artista, a.Ano AS ano_lancamento
  FROM alb0 a LEFT JOIN art t ON a.Artista IS NOT DISTINCT FROM t.nome_artista
), par AS (
  SELECT row_number() OVER (ORDER BY page_ord, row_ord, tok_ord) AS parada_id, Entrada_Parada AS entrada_parada
  FROM (SELECT *, row_number() OVER (PARTITION BY Entrada_Parada ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r)
  WHERE rn = 1
)
SELECT * FROM art
