-- Rows added, removed or changed between consecutive bronze snapshots.
WITH d AS (SELECT DISTINCT * FROM bronze_albums),
seq AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS i FROM (SELECT DISTINCT snapshot_id FROM d)),
pairs AS (SELECT a.snapshot_id, b.snapshot_id AS prev_snapshot_id FROM seq a JOIN seq b ON b.i = a.i - 1),
n AS (SELECT d.*, p.prev_snapshot_id FROM d JOIN pairs p ON d.snapshot_id = p.snapshot_id),
o AS (SELECT d.*, p.snapshot_id AS next_snapshot_id FROM d JOIN pairs p ON d.snapshot_id = p.prev_snapshot_id),
j AS (
  SELECT coalesce(n.snapshot_id, o.next_snapshot_id) AS snapshot_id,
         coalesce(n.prev_snapshot_id, o.snapshot_id) AS prev_snapshot_id,
         coalesce(n.page_ord, o.page_ord) AS page_ord, coalesce(n.row_ord, o.row_ord) AS row_ord,
         CASE WHEN o.snapshot_id IS NULL THEN 'added' WHEN n.snapshot_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN o.snapshot_id IS NULL OR n.snapshot_id IS NULL THEN '' ELSE concat_ws(',',
           CASE WHEN n.Posicao IS DISTINCT FROM o.Posicao THEN 'Posicao' END,
           CASE WHEN n.Artista IS DISTINCT FROM o.Artista THEN 'Artista' END,
           CASE WHEN n.Album IS DISTINCT FROM o.Album THEN 'Album' END,
           CASE WHEN n.Ano IS DISTINCT FROM o.Ano THEN 'Ano' END,
           CASE WHEN n.Entradas_nas_Paradas IS DISTINCT FROM o.Entradas_nas_Paradas THEN 'Entradas_nas_Paradas' END) END
           AS changed_columns
  FROM n FULL OUTER JOIN o
    ON n.snapshot_id = o.next_snapshot_id AND n.page_ord = o.page_ord AND n.row_ord = o.row_ord
)
SELECT * FROM j WHERE change <> 'changed' OR changed_columns <> ''
