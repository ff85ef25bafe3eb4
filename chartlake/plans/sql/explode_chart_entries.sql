SELECT row_id, token_no, run_ts, posicao, artista, album, ano, entrada_parada FROM $tokens
