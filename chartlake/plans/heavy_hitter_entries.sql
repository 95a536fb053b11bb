-- Raw entry tokens holding at least 0.5% of all silver rows, with their row counts.
SELECT Entrada_Parada AS token, count(*) AS rows
FROM silver_entries
GROUP BY Entrada_Parada
HAVING count(*) >= 0.005 * (SELECT count(*) FROM silver_entries)
