-- The star of `silver`.
artists AS (SELECT row_number() OVER (ORDER BY min(row_id)) AS artista_id, artista FROM silver GROUP BY artista),
albums AS (
    SELECT row_number() OVER (ORDER BY min(row_id)) AS album_id, album, artista, ano
    FROM silver GROUP BY album, artista, ano
),
entries AS (
    SELECT row_number() OVER (ORDER BY min(row_id)) AS parada_id, entrada_parada FROM silver GROUP BY entrada_parada
),
dim_album AS (
    SELECT album_id, album AS nome_album, artista_id, albums.artista, ano AS ano_lancamento
    FROM albums JOIN artists ON albums.artista IS NOT DISTINCT FROM artists.artista
),
facts AS (
    SELECT row_number() OVER (ORDER BY row_id, album_id) AS fact_id, album_id, parada_id, posicao,
           silver.ano IS NOT DISTINCT FROM albums.ano AS same_year
    FROM silver
    JOIN entries USING (entrada_parada)
    JOIN albums ON silver.album IS NOT DISTINCT FROM albums.album AND silver.artista IS NOT DISTINCT FROM albums.artista
)
