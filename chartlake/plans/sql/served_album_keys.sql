SELECT row_id, silver.artista, album, album_id
FROM silver_rows AS silver
LEFT JOIN (
    SELECT min(album_id) AS album_id, artista, nome_album
    FROM served_albums GROUP BY artista, nome_album, ano_lancamento
) AS albums ON silver.artista IS NOT DISTINCT FROM albums.artista AND album IS NOT DISTINCT FROM nome_album
