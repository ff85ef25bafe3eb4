SELECT artista, album, count(DISTINCT [ano]) AS year_count, count(*) AS silver_count,
       year_count * silver_count AS fact_count, fact_count - silver_count AS extra_facts
FROM $newest_silver
GROUP BY artista, album
HAVING year_count > 1
