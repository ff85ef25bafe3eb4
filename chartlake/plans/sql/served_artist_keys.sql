SELECT row_id, artista, min(artista_id) AS artista_id
FROM silver_rows LEFT JOIN served_artists ON artista IS NOT DISTINCT FROM nome_artista
GROUP BY row_id, artista
