SELECT row_id, artista, album,
       CASE WHEN regexp_full_match(posicao, '[0-9]{1,9}') THEN posicao::INT END AS page_rank,
       CASE WHEN regexp_full_match(ano, '[0-9]{4}') THEN ano::INT END AS release_year,
       CASE WHEN page_rank IS NULL AND release_year IS NULL THEN 'both'
            WHEN page_rank IS NULL THEN 'rank'
            WHEN release_year IS NULL THEN 'year' END AS problem
FROM $newest_bronze
