-- Pages whose distinct row count changed by 20% or more from the previous bronze snapshot (a missing page counts 0).
WITH d AS (SELECT DISTINCT * FROM bronze_albums),
seq AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS i FROM (SELECT DISTINCT snapshot_id FROM d)),
c AS (SELECT d.snapshot_id, s.i, d.page_ord, count(*) AS rows FROM d JOIN seq s USING (snapshot_id) GROUP BY ALL),
pairs AS (SELECT a.snapshot_id, a.i, b.snapshot_id AS prev_snapshot_id FROM seq a JOIN seq b ON b.i = a.i - 1)
SELECT p.snapshot_id, p.prev_snapshot_id, o.page_ord, coalesce(n.rows, 0) AS rows, o.rows AS prev_rows,
       round(abs(coalesce(n.rows, 0) - o.rows) / o.rows, 6) AS change_share
FROM pairs p
JOIN c o ON o.i = p.i - 1
LEFT JOIN c n ON n.i = p.i AND n.page_ord = o.page_ord
WHERE abs(coalesce(n.rows, 0) - o.rows) / o.rows >= 0.2
