WITH silver AS $newest_silver,
$star
SELECT fact_id, album_id, artista_id, parada_id, artista AS nome_artista, nome_album, ano_lancamento,
       entrada_parada, posicao
FROM facts JOIN dim_album USING (album_id) JOIN entries USING (parada_id)
