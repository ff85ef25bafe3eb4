SELECT run_ts, 'silver_bronze_albums_' || strftime(run_ts, '%Y%m%d_%H%M%S') || '.parquet' AS snapshot_key,
       posicao, artista, album, ano, entrada_parada
FROM $tokens
QUALIFY row_number() OVER (PARTITION BY run_ts, artista, album, ano, entrada_parada ORDER BY row_id) = 1
