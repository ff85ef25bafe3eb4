WITH $placings,
counts AS (
    SELECT release_year, artista_id, count(*) AS placed
    FROM placings WHERE artista_id IS NOT NULL AND release_year IS NOT NULL GROUP BY ALL
),
spread AS (
    SELECT release_year, sum(abs(a.placed - b.placed)) AS differences
    FROM counts AS a JOIN counts AS b USING (release_year) GROUP BY release_year
)
SELECT release_year, count(*) AS artists, sum(placed)::BIGINT AS placings, median(placed) AS median_placings,
       list_sum(max(placed, 10)) / sum(placed) AS top10_share, differences / (2 * count(*) * sum(placed)) AS gini
FROM counts JOIN spread USING (release_year)
GROUP BY release_year, differences
