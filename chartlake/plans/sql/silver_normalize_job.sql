SELECT posicao, artista, album, ano, entrada_parada, row_id AS source_row_id, token_no
FROM $newest_tokens
QUALIFY row_number() OVER (PARTITION BY artista, album, ano, entrada_parada ORDER BY row_id, token_no) = 1
