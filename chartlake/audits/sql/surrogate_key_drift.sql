WITH silver AS $newest_silver,
$star
SELECT served.album_id AS old_album_id, albums.album_id AS new_album_id,
       CASE WHEN old_album_id = new_album_id THEN 'kept'
            WHEN old_album_id <> new_album_id THEN 'moved'
            WHEN new_album_id IS NULL THEN 'dropped'
            ELSE 'new' END AS state
FROM served_albums AS served
FULL JOIN albums ON [nome_album, served.artista, ano_lancamento] IS NOT DISTINCT FROM [album, albums.artista, ano]
