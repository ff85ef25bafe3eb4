WITH $placings
SELECT release_year,
       row_number() OVER (PARTITION BY release_year ORDER BY charts DESC, best_peak, album_id)::INT AS place,
       album_id, nome_album, artista, charts, best_peak
FROM (SELECT album_id, release_year, count(DISTINCT chart) AS charts, min(peak) AS best_peak FROM placings GROUP BY ALL)
JOIN served_albums USING (album_id)
WHERE release_year IS NOT NULL
QUALIFY place <= 10
