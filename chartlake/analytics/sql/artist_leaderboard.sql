WITH $placings
SELECT artista_id, nome_artista, count(DISTINCT album_id) AS albums, count(peak) AS placings,
       count(DISTINCT chart) AS charts, count(*) FILTER (peak = 1) AS number_ones, min(peak) AS best_peak,
       rank() OVER (ORDER BY number_ones DESC, count(peak) DESC) AS artist_rank
FROM served_artists
LEFT JOIN served_albums USING (artista_id)
LEFT JOIN (SELECT album_id, chart, peak FROM placings) USING (album_id)
GROUP BY artista_id, nome_artista
