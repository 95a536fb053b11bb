-- Per bronze snapshot: rows and counts of each kind of dirty row.
SELECT snapshot_id, count(*) AS rows,
       count(*) FILTER (WHERE Entradas_nas_Paradas IS NULL) AS null_lists,
       count(*) FILTER (WHERE Entradas_nas_Paradas = '') AS empty_lists,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Posicao, '[0-9]+'), false)) AS odd_rank,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Ano, '[0-9]{4}'), false)) AS odd_year,
       count(*) FILTER (WHERE coalesce(length(Posicao) > 255, false) OR coalesce(length(Artista) > 255, false)
                           OR coalesce(length(Album) > 255, false) OR coalesce(length(Ano) > 255, false)) AS long_values,
       count(*) - count(DISTINCT (snapshot_id, page_ord, row_ord, Posicao, Artista, Album, Ano, Entradas_nas_Paradas)) AS repeated_rows,
       count(DISTINCT page_ord) AS pages
FROM bronze_albums GROUP BY snapshot_id
