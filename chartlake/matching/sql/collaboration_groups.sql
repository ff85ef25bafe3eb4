WITH RECURSIVE members AS (
    SELECT DISTINCT artista_id, trim(piece, $whitespace) AS performer
    FROM (SELECT artista_id, unnest(string_split(nome_artista, ' feat. ')) AS piece FROM served_artists)
    WHERE performer <> ''
),
together AS (
    SELECT DISTINCT a.performer, b.performer AS partner FROM members AS a JOIN members AS b USING (artista_id)
),
reach AS (
    SELECT performer, performer AS reached FROM members
    UNION
    SELECT reach.performer, partner FROM reach JOIN together ON reached = together.performer
)
SELECT performer, partners, min(reached) AS group_name, count(*) AS group_size
FROM reach JOIN (SELECT performer, count(*) - 1 AS partners FROM together GROUP BY performer) USING (performer)
GROUP BY performer, partners
