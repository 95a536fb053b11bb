-- Per printed year: distinct albums, artists and entry rows.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT Ano, count(DISTINCT (Album, Artista)) AS albums, count(DISTINCT ROW(Artista)) AS artists,
       count(*) AS entries
FROM r GROUP BY Ano
