-- Entries added, removed or re-ranked between consecutive silver snapshots.
WITH d AS (
  SELECT snapshot_id, Artista, Album, Ano, Entrada_Parada, Posicao FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, Artista, Album, Ano, Entrada_Parada
                                 ORDER BY page_ord, row_ord, tok_ord) AS rn
    FROM silver_entries
  ) WHERE rn = 1
),
seq AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS i FROM (SELECT DISTINCT snapshot_id FROM d)),
pairs AS (SELECT a.snapshot_id, b.snapshot_id AS prev_snapshot_id FROM seq a JOIN seq b ON b.i = a.i - 1),
n AS (SELECT d.*, p.prev_snapshot_id FROM d JOIN pairs p ON d.snapshot_id = p.snapshot_id),
o AS (SELECT d.*, p.snapshot_id AS next_snapshot_id FROM d JOIN pairs p ON d.snapshot_id = p.prev_snapshot_id)
SELECT coalesce(n.snapshot_id, o.next_snapshot_id) AS snapshot_id,
       coalesce(n.prev_snapshot_id, o.snapshot_id) AS prev_snapshot_id,
       CASE WHEN n.snapshot_id IS NOT NULL THEN n.Artista ELSE o.Artista END AS Artista,
       CASE WHEN n.snapshot_id IS NOT NULL THEN n.Album ELSE o.Album END AS Album,
       CASE WHEN n.snapshot_id IS NOT NULL THEN n.Ano ELSE o.Ano END AS Ano,
       CASE WHEN n.snapshot_id IS NOT NULL THEN n.Entrada_Parada ELSE o.Entrada_Parada END AS Entrada_Parada,
       CASE WHEN o.snapshot_id IS NULL THEN 'added' WHEN n.snapshot_id IS NULL THEN 'removed' ELSE 'rank_changed' END AS change,
       n.Posicao AS posicao
FROM n FULL OUTER JOIN o
  ON n.snapshot_id = o.next_snapshot_id AND n.Artista IS NOT DISTINCT FROM o.Artista
 AND n.Album IS NOT DISTINCT FROM o.Album AND n.Ano IS NOT DISTINCT FROM o.Ano
 AND n.Entrada_Parada IS NOT DISTINCT FROM o.Entrada_Parada
WHERE n.snapshot_id IS NULL OR o.snapshot_id IS NULL OR n.Posicao IS DISTINCT FROM o.Posicao
