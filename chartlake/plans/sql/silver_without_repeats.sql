SELECT run_ts, artista, album, ano, entrada_parada, row_id, posicao
FROM silver_rows
QUALIFY row_number() OVER (PARTITION BY run_ts, artista, album, ano, entrada_parada ORDER BY row_id) = 1
