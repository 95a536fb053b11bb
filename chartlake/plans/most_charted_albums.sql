-- The 50 albums with the most distinct raw entries, ties kept.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT Artista, Album, Ano, entries, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY entries DESC) AS INTEGER) AS rank
  FROM (SELECT Artista, Album, Ano, count(DISTINCT ROW(Entrada_Parada)) AS entries FROM r GROUP BY Artista, Album, Ano)
) WHERE rank <= 50
