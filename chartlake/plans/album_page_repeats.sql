-- Albums on two or more pages of the newest complete bronze snapshot.
WITH s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM bronze_albums) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'bronze' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), b AS (
  SELECT * FROM bronze_albums WHERE snapshot_id = (SELECT s FROM s)
), d AS (SELECT DISTINCT * FROM b)
SELECT Artista, Album, Ano, count(DISTINCT page_ord) AS pages, count(*) AS rows,
       arg_min(Posicao, (TRY_CAST(Posicao AS HUGEINT), Posicao)) FILTER (WHERE regexp_full_match(Posicao, '[0-9]+')) AS best_rank
FROM d GROUP BY Artista, Album, Ano
HAVING count(DISTINCT page_ord) >= 2
