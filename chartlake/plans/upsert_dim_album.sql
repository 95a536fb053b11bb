-- Published albums plus the newest silver snapshot's new albums with continued keys.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
),
triples AS (
  SELECT Album, Artista, Ano, page_ord, row_ord, tok_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY Album, Artista, Ano ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r
  ) WHERE rn = 1
), new AS (
  SELECT * FROM triples t
  WHERE NOT EXISTS (SELECT 1 FROM published_albums p
                    WHERE p.nome_album IS NOT DISTINCT FROM t.Album AND p.artista IS NOT DISTINCT FROM t.Artista
                      AND p.ano_lancamento IS NOT DISTINCT FROM t.Ano)
), known AS (
  SELECT artista, min(artista_id) AS artista_id FROM published_albums WHERE artista_id IS NOT NULL GROUP BY artista
), artfirst AS (
  SELECT Artista, page_ord, row_ord, tok_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY Artista ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r
  ) WHERE rn = 1
), unkeyed AS (
  SELECT a.* FROM artfirst a
  WHERE EXISTS (SELECT 1 FROM new n WHERE n.Artista IS NOT DISTINCT FROM a.Artista)
    AND NOT EXISTS (SELECT 1 FROM known k WHERE k.artista IS NOT DISTINCT FROM a.Artista)
), fresh AS (
  SELECT Artista, (SELECT coalesce(max(artista_id), 0) FROM published_albums)
                  + row_number() OVER (ORDER BY page_ord, row_ord, tok_ord) AS artista_id
  FROM unkeyed
), keys AS (
  SELECT artista AS Artista, artista_id FROM known UNION ALL SELECT Artista, artista_id FROM fresh
)
SELECT album_id, nome_album, artista_id, artista, ano_lancamento, published_at FROM published_albums
UNION ALL
SELECT (SELECT coalesce(max(album_id), 0) FROM published_albums)
         + row_number() OVER (ORDER BY n.page_ord, n.row_ord, n.tok_ord) AS album_id,
       n.Album AS nome_album, k.artista_id, n.Artista AS artista, n.Ano AS ano_lancamento,
       CAST(strptime((SELECT s FROM s), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS published_at
FROM new n LEFT JOIN keys k ON n.Artista IS NOT DISTINCT FROM k.Artista
