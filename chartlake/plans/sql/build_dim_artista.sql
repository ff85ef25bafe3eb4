WITH silver AS $newest_silver,
$star
SELECT artista_id, artista AS nome_artista FROM artists
