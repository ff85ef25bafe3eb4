WITH titles AS (
    SELECT artista, album,
           list_distinct([lower(album)[i:i + 2] FOR i IN range(1, length(lower(album)) - 1)]) AS trigrams
    FROM (SELECT DISTINCT artista, album FROM $newest_bronze)
    WHERE len(trigrams) > 0
)
SELECT artista, a.album AS title_a, b.album AS title_b,
       len(list_intersect(a.trigrams, b.trigrams)) / len(list_distinct(a.trigrams || b.trigrams)) AS similarity
FROM titles AS a JOIN titles AS b USING (artista)
WHERE title_a < title_b AND similarity >= 0.7
