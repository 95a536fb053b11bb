-- Per bronze snapshot: nearest-rank percentiles, maximum and sum of entry-list lengths.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
), l AS (
  SELECT snapshot_id, CAST(len(string_split(trim(Entradas_nas_Paradas, (SELECT w FROM ws)), ',')) AS INTEGER) AS len
  FROM bronze_albums WHERE Entradas_nas_Paradas IS NOT NULL
), c AS (
  SELECT snapshot_id, len, count(*) OVER (PARTITION BY snapshot_id ORDER BY len RANGE UNBOUNDED PRECEDING) AS cum,
         count(*) OVER (PARTITION BY snapshot_id) AS n
  FROM l
)
SELECT snapshot_id, max(n) AS lists,
       CAST(min(len) FILTER (WHERE cum * 100 >= n * 50) AS INTEGER) AS p50,
       CAST(min(len) FILTER (WHERE cum * 100 >= n * 90) AS INTEGER) AS p90,
       CAST(min(len) FILTER (WHERE cum * 100 >= n * 99) AS INTEGER) AS p99,
       CAST(max(len) AS INTEGER) AS max_len,
       CAST((SELECT sum(l2.len) FROM l l2 WHERE l2.snapshot_id = c.snapshot_id) AS BIGINT) AS total_tokens
FROM c GROUP BY snapshot_id
