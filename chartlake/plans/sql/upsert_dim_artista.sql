WITH arriving AS (SELECT artista, min(row_id) AS row_id FROM $newest_silver GROUP BY artista)
SELECT artista_id, nome_artista, if(row_id IS NULL, 'absent', 'matched') AS state
FROM served_artists LEFT JOIN arriving ON nome_artista IS NOT DISTINCT FROM artista
UNION ALL
SELECT (SELECT coalesce(max(artista_id), 0) FROM served_artists) + row_number() OVER (ORDER BY row_id),
       artista, 'inserted'
FROM arriving ANTI JOIN served_artists ON nome_artista IS NOT DISTINCT FROM artista
