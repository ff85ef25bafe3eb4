SELECT first(posicao ORDER BY row_id) AS posicao, artista, album, ano, entrada_parada, count(*) AS occurrences
FROM (SELECT * REPLACE (trim(entrada_parada, $whitespace) AS entrada_parada) FROM $newest_tokens)
GROUP BY artista, album, ano, entrada_parada
