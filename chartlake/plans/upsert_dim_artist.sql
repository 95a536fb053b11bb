-- Published artist keys plus the newest silver snapshot's new artists, numbered after them.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
),
existing AS (
  SELECT DISTINCT artista_id, artista AS nome_artista FROM published_albums WHERE artista_id IS NOT NULL
), firsts AS (
  SELECT Artista, page_ord, row_ord, tok_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY Artista ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r
  ) WHERE rn = 1
), new AS (
  SELECT * FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM published_albums p WHERE p.artista IS NOT DISTINCT FROM f.Artista)
), mx AS (SELECT coalesce(max(artista_id), 0) AS m FROM published_albums)
SELECT artista_id, nome_artista FROM existing
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY page_ord, row_ord, tok_ord) AS artista_id, Artista AS nome_artista
FROM new
