SELECT fact_id, nome_artista, nome_album, ano_lancamento, entrada_parada, posicao
FROM served_facts
LEFT JOIN served_albums USING (album_id)
LEFT JOIN served_artists USING (artista_id)
LEFT JOIN served_entries USING (parada_id)
