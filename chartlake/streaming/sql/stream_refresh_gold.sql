WITH silver AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY tokens.row_id, token_no) AS row_id)
    FROM $newest_tokens AS tokens
    QUALIFY row_number() OVER (PARTITION BY artista, album, ano, entrada_parada ORDER BY tokens.row_id, token_no) = 1
),
$star
SELECT fact_id, album_id, parada_id, posicao FROM facts
