-- Rows of the newest complete bronze snapshot, as stored.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM bronze_albums) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'bronze' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), b AS (
  SELECT * FROM bronze_albums WHERE snapshot_id = (SELECT s FROM s)
)
SELECT * FROM b
