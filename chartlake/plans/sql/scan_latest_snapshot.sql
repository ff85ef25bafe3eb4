SELECT 'bronze_albums_' || strftime(run_ts, '%Y%m%d_%H%M%S') || '.parquet' AS snapshot_key,
       row_id, posicao, artista, album, ano, entradas_nas_paradas
FROM $newest_bronze
