-- Bronze keys (snapshot_id, page_ord, row_ord) held twice or with a null part.
SELECT snapshot_id, page_ord, row_ord, count(*) AS rows
FROM bronze_albums
GROUP BY snapshot_id, page_ord, row_ord
HAVING count(*) > 1 OR snapshot_id IS NULL OR page_ord IS NULL OR row_ord IS NULL
