-- The 20 most frequent raw entry tokens, ties at the boundary kept.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT token, rows, rank FROM (
  SELECT token, rows, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
  FROM (SELECT Entrada_Parada AS token, count(*) AS rows FROM r GROUP BY Entrada_Parada)
) WHERE rank <= 20
