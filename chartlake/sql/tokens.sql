(
    SELECT row_id, run_ts, page_year, posicao, artista, album, ano,
           unnest(pieces) AS entrada_parada, generate_subscripts(pieces, 1)::INT AS token_no
    FROM (SELECT *, string_split(trim(entradas_nas_paradas, $whitespace), ',') AS pieces FROM bronze_rows)
)
