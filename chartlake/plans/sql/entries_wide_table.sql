SELECT token_no - 1 AS slot, count(*) AS filled_rows, (SELECT count(*) FROM $newest_bronze) - count(*) AS padded_rows,
       count(DISTINCT entrada_parada) AS distinct_tokens, first(entrada_parada ORDER BY row_id) AS first_token
FROM $newest_tokens
GROUP BY token_no
