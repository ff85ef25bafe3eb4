WITH known AS (SELECT nome_artista, min(artista_id) AS artista_id FROM served_artists GROUP BY nome_artista),
added AS (
    SELECT artista AS nome_artista,
           (SELECT coalesce(max(artista_id), 0) FROM served_artists) + row_number() OVER (ORDER BY min(album_id))
    FROM served_albums ANTI JOIN known ON artista IS NOT DISTINCT FROM known.nome_artista
    GROUP BY artista
),
albums AS (
    SELECT album_id, artista, min(album_id) OVER (PARTITION BY nome_album, artista, ano_lancamento) AS kept_id
    FROM served_albums
),
entries AS (SELECT parada_id, min(parada_id) OVER (PARTITION BY entrada_parada) AS kept_id FROM served_entries)
SELECT fact_id, albums.kept_id AS album_id, artista_id, entries.kept_id AS parada_id, nome_artista, posicao
FROM served_facts
JOIN albums USING (album_id)
JOIN entries USING (parada_id)
JOIN (FROM known UNION ALL FROM added) ON artista IS NOT DISTINCT FROM nome_artista
