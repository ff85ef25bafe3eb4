SELECT *, if(parent_id IS NULL, 'null', 'missing') AS problem
FROM (
    SELECT 'fact_album' AS link, fact_id AS child_id, album_id AS parent_id
    FROM served_facts ANTI JOIN served_albums USING (album_id)
    UNION ALL
    SELECT 'fact_entry', fact_id, parada_id FROM served_facts ANTI JOIN served_entries USING (parada_id)
    UNION ALL
    SELECT 'album_artist', album_id, artista_id FROM served_albums ANTI JOIN served_artists USING (artista_id)
)
