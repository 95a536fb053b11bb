-- Per layer, the data object modified last (ties to the smallest path).
SELECT layer, snapshot_id, path, modification_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY layer ORDER BY modification_time DESC, path) AS rn
  FROM snapshot_files
  WHERE NOT ends_with(path, '/_SUCCESS') AND NOT contains(path, '/_temporary/')
)
WHERE rn = 1
