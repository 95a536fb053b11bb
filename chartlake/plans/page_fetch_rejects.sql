-- Album page fetches with a non-200 status or a connection error, with the reason.
SELECT page_id, run_id, url, status, coalesce(error, 'status ' || CAST(status AS VARCHAR)) AS reason
FROM album_pages
WHERE status <> 200 OR error IS NOT NULL
