-- Distinct bronze rows.
SELECT DISTINCT * FROM bronze_albums
