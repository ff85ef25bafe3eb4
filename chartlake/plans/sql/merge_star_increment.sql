WITH silver AS (SELECT *, [album, artista, ano] AS triple FROM $newest_silver),
old_albums AS (
    SELECT [nome_album, artista, ano_lancamento] AS triple, min(album_id) AS album_id FROM served_albums GROUP BY ALL
),
albums AS (
    FROM old_albums
    UNION ALL
    SELECT triple, (SELECT coalesce(max(album_id), 0) FROM served_albums) + row_number() OVER (ORDER BY min(row_id))
    FROM silver ANTI JOIN old_albums USING (triple) GROUP BY triple
),
entries AS (
    SELECT entrada_parada, min(parada_id) AS parada_id FROM served_entries GROUP BY ALL
    UNION ALL
    SELECT entrada_parada,
           (SELECT coalesce(max(parada_id), 0) FROM served_entries) + row_number() OVER (ORDER BY min(row_id))
    FROM silver ANTI JOIN served_entries USING (entrada_parada) GROUP BY entrada_parada
)
SELECT (SELECT coalesce(max(fact_id), 0) FROM served_facts) + row_number() OVER (ORDER BY min(row_id)) AS fact_id,
       album_id, parada_id, first(posicao ORDER BY row_id) AS posicao
FROM silver JOIN albums USING (triple) JOIN entries USING (entrada_parada)
ANTI JOIN served_facts USING (album_id, parada_id)
GROUP BY album_id, parada_id
