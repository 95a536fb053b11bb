-- All silver snapshots folded into first and last sightings per entry.
WITH d AS (
  SELECT snapshot_id, Artista, Album, Ano, Entrada_Parada, Posicao FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, Artista, Album, Ano, Entrada_Parada
                                 ORDER BY page_ord, row_ord, tok_ord) AS rn
    FROM silver_entries
  ) WHERE rn = 1
),
h AS (
  SELECT Artista, Album, Ano, Entrada_Parada,
         min(snapshot_id) OVER e AS first_snapshot, max(snapshot_id) OVER e AS last_snapshot,
         count(*) OVER e AS snapshots,
         first_value(Posicao) OVER (e ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_posicao,
         last_value(Posicao) OVER (e ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_posicao
  FROM d
  WINDOW e AS (PARTITION BY Artista, Album, Ano, Entrada_Parada)
)
SELECT DISTINCT * FROM h
