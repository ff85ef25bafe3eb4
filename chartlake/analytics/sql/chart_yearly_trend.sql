WITH $placings,
years AS (
    SELECT chart, unnest(range(min(release_year), max(release_year) + 1))::INT AS release_year
    FROM placings GROUP BY chart
)
SELECT chart, release_year, count(DISTINCT album_id) AS albums, albums - lag(albums) OVER w AS yearly_change,
       avg(albums) OVER (w ROWS 4 PRECEDING) AS mean_5y
FROM years LEFT JOIN placings USING (chart, release_year)
GROUP BY chart, release_year
WINDOW w AS (PARTITION BY chart ORDER BY release_year)
