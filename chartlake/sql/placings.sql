unparsed AS (FROM served_entries),
$parsed,
placings AS (
    SELECT album_id, artista_id, release_year, chart, peak
    FROM served_facts JOIN $dated_albums USING (album_id) JOIN parsed USING (parada_id)
    WHERE peak IS NOT NULL
)
