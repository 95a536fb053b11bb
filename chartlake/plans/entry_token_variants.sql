-- Stripped tokens shared by two or more raw token texts.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), s AS (
  SELECT max(d.snapshot_id) AS s
  FROM (SELECT DISTINCT snapshot_id FROM silver_entries) d
  JOIN (SELECT DISTINCT snapshot_id FROM snapshot_files
        WHERE layer = 'silver' AND ends_with(path, '/_SUCCESS')) f ON d.snapshot_id = f.snapshot_id
), r AS (
  SELECT * FROM silver_entries WHERE snapshot_id = (SELECT s FROM s)
)
SELECT trim(Entrada_Parada, (SELECT w FROM ws)) AS token, count(DISTINCT Entrada_Parada) AS variants,
       count(*) AS rows
FROM r GROUP BY 1
HAVING count(DISTINCT Entrada_Parada) >= 2
