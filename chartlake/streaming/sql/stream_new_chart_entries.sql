SELECT artista, album, ano, trim(entrada_parada, $whitespace) AS entry_text FROM silver_rows WHERE entry_text <> ''
EXCEPT
SELECT artista, nome_album, ano_lancamento, trim(entrada_parada, $whitespace)
FROM served_facts JOIN served_albums USING (album_id) JOIN served_entries USING (parada_id)
