WITH $placings
SELECT chart, artista_id, nome_artista, count(DISTINCT album_id) AS number_ones,
       rank() OVER (PARTITION BY chart ORDER BY number_ones DESC)::INT AS artist_rank,
       number_ones / sum(number_ones) OVER (PARTITION BY chart) AS chart_share
FROM placings JOIN served_artists USING (artista_id)
WHERE peak = 1
GROUP BY chart, artista_id, nome_artista
QUALIFY artist_rank <= 3
