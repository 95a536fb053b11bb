-- Runs of consecutive bronze snapshots in which an album keeps the same rank.
WITH seq AS (
  SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS i FROM (SELECT DISTINCT snapshot_id FROM bronze_albums)
), firsts AS (
  SELECT snapshot_id, Artista, Album, Ano, Posicao FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, Artista, Album, Ano ORDER BY page_ord, row_ord) AS rn
    FROM bronze_albums
  ) WHERE rn = 1
), flagged AS (
  SELECT f.*, s.i,
         CASE WHEN lag(s.i) OVER w IS NULL OR lag(s.i) OVER w <> s.i - 1
                   OR lag(f.Posicao) OVER w IS DISTINCT FROM f.Posicao THEN 1 ELSE 0 END AS st
  FROM firsts f JOIN seq s USING (snapshot_id)
  WINDOW w AS (PARTITION BY f.Artista, f.Album, f.Ano ORDER BY s.i)
), runs AS (
  SELECT *, sum(st) OVER (PARTITION BY Artista, Album, Ano ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM flagged
)
SELECT Artista, Album, Ano, min(snapshot_id) AS valid_from, max(snapshot_id) AS valid_to, any_value(Posicao) AS rank
FROM runs GROUP BY Artista, Album, Ano, run
