-- Albums holding two or more distinct page ranks, with the rank of their first row.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
),
f AS (
  SELECT Artista, Album, Ano, Posicao AS first_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY Artista, Album, Ano ORDER BY page_ord, row_ord, tok_ord) AS rn FROM r
  ) WHERE rn = 1
), g AS (
  SELECT Artista, Album, Ano, count(DISTINCT ROW(Posicao)) AS ranks, count(*) AS rows FROM r GROUP BY Artista, Album, Ano
)
SELECT g.Artista, g.Album, g.Ano, g.ranks, g.rows, f.first_rank
FROM g JOIN f ON g.Artista IS NOT DISTINCT FROM f.Artista AND g.Album IS NOT DISTINCT FROM f.Album
             AND g.Ano IS NOT DISTINCT FROM f.Ano
WHERE g.ranks >= 2
