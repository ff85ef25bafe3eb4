SELECT artista, album, ano, max(run_ts) AS last_run_ts,
       first(posicao ORDER BY run_ts DESC, row_id) AS posicao,
       first(entradas_nas_paradas ORDER BY run_ts DESC, row_id) AS entradas_nas_paradas,
       min(CASE WHEN regexp_full_match(posicao, '[0-9]{1,9}') THEN posicao::INT END) AS best_rank,
       count(*) AS sightings
FROM bronze_rows
GROUP BY artista, album, ano
