-- Per album and chart, the best peak over all silver snapshots and the first snapshot reaching it.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), p AS (
  SELECT snapshot_id, Artista, Album, Ano,
         nullif(regexp_extract(trim(Entrada_Parada, (SELECT w FROM ws)), (SELECT '(?s)^(.*[^' || w || '])[' || w || ']+([0-9]+)$' FROM ws), 1), '') AS chart,
         nullif(regexp_extract(trim(Entrada_Parada, (SELECT w FROM ws)), (SELECT '(?s)^(.*[^' || w || '])[' || w || ']+([0-9]+)$' FROM ws), 2), '') AS digits
  FROM silver_entries
), q AS (
  SELECT snapshot_id, Artista, Album, Ano, chart, CASE WHEN length(digits) <= 9 THEN CAST(digits AS INTEGER) END AS peak
  FROM p WHERE chart IS NOT NULL
)
SELECT Artista, Album, Ano, chart, min(peak) AS best_peak, min(snapshot_id) FILTER (WHERE peak = best_peak_w) AS first_reached,
       count(DISTINCT snapshot_id) AS snapshots
FROM (SELECT *, min(peak) OVER (PARTITION BY Artista, Album, Ano, chart) AS best_peak_w FROM q WHERE peak IS NOT NULL)
GROUP BY Artista, Album, Ano, chart
