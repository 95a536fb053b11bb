-- Per artist of the published star: fact rows, distinct albums and entry keys.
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
), f0 AS (
  SELECT r.page_ord, r.row_ord, r.tok_ord, a.album_id, p.parada_id, r.Posicao AS posicao
  FROM r
  LEFT JOIN alb a ON r.Album IS NOT DISTINCT FROM a.nome_album AND r.Artista IS NOT DISTINCT FROM a.artista
  LEFT JOIN par p ON r.Entrada_Parada IS NOT DISTINCT FROM p.entrada_parada
), fact AS (
  SELECT row_number() OVER (ORDER BY page_ord, row_ord, tok_ord, album_id) AS fact_id, album_id, parada_id, posicao
  FROM f0
), star AS (
  SELECT f.fact_id, f.album_id, f.parada_id, f.posicao, a.nome_album, a.artista_id, t.nome_artista,
         a.ano_lancamento, p.entrada_parada
  FROM fact f
  LEFT JOIN alb a ON f.album_id = a.album_id
  LEFT JOIN art t ON a.artista_id = t.artista_id
  LEFT JOIN par p ON f.parada_id = p.parada_id
)
SELECT nome_artista, count(*) AS fact_rows, count(DISTINCT album_id) AS albums, count(DISTINCT parada_id) AS entries
FROM star GROUP BY nome_artista
