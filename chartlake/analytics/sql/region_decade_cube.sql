WITH $placings
SELECT ['region_decade', 'region', 'decade', 'total'][grouping(chart_region, decade) + 1] AS grain,
       chart_region, decade, count(*) AS placings, count(DISTINCT album_id) AS albums,
       count(DISTINCT artista_id) AS artists, avg(peak) AS mean_peak
FROM (SELECT *, release_year // 10 * 10 AS decade FROM placings) LEFT JOIN $catalog USING (chart)
GROUP BY CUBE (chart_region, decade)
HAVING count(*) > 0
