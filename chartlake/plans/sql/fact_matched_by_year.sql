WITH silver AS $newest_silver,
$star
SELECT row_number() OVER (ORDER BY facts.fact_id) AS fact_id, album_id, parada_id, posicao FROM facts WHERE same_year
