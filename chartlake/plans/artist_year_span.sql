-- Per artist: first and last four-digit year and number of distinct years.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT Artista,
       min(Ano) FILTER (WHERE regexp_full_match(Ano, '[0-9]{4}')) AS first_year,
       max(Ano) FILTER (WHERE regexp_full_match(Ano, '[0-9]{4}')) AS last_year,
       count(DISTINCT Ano) FILTER (WHERE regexp_full_match(Ano, '[0-9]{4}')) AS years
FROM r GROUP BY Artista
