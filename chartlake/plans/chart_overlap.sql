-- Albums that every two charts share in the newest complete silver snapshot.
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
), listed AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY Artista, Album, Ano) AS album,
         trim(regexp_extract(trim(Entrada_Parada, w), '(?s)^(.*)[' || w || ']([0-9]+)$', 1), w) AS chart
  FROM silver_entries, ws WHERE snapshot_id = (SELECT s FROM s)
), charts AS (
  SELECT * FROM listed WHERE chart <> ''
), sizes AS (
  SELECT chart, count(*) AS albums FROM charts GROUP BY chart
), pairs AS (
  SELECT a.chart AS chart_a, b.chart AS chart_b, count(*) AS albums_both
  FROM charts a JOIN charts b ON a.album = b.album AND a.chart < b.chart GROUP BY ALL
)
SELECT chart_a, chart_b, x.albums AS albums_a, y.albums AS albums_b, albums_both,
       albums_both / (x.albums + y.albums - albums_both) AS similarity
FROM pairs JOIN sizes x ON x.chart = chart_a JOIN sizes y ON y.chart = chart_b
