-- Per layer, the greatest snapshot id whose folder holds a _SUCCESS marker.
SELECT layer, max(snapshot_id) AS snapshot_id
FROM snapshot_files
WHERE ends_with(path, '/_SUCCESS')
GROUP BY layer
