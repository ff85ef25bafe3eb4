SELECT row_id, posicao, artista, album, ano, token_no - 1 AS slot, entrada_parada FROM $tokens
