-- Titles by one artist listed under several years, and the fact rows they add.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT Album, Artista, years, silver_rows, silver_rows * years AS fact_rows, silver_rows * years - silver_rows AS extra_rows
FROM (SELECT Album, Artista, count(DISTINCT ROW(Ano)) AS years, count(*) AS silver_rows FROM r GROUP BY Album, Artista)
WHERE years >= 2
