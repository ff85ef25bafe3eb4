WITH silver AS $newest_silver,
$star
SELECT fact_id, album_id, parada_id, posicao FROM facts
