-- Per artist of the newest complete silver snapshot: albums, entries, distinct raw entries.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT Artista, count(DISTINCT (Album, Ano)) AS albums, count(*) AS entries,
       count(DISTINCT ROW(Entrada_Parada)) AS distinct_entries
FROM r GROUP BY Artista
