WITH $placings,
links AS (SELECT album_id, chart, count(*) OVER (PARTITION BY chart) AS albums FROM placings GROUP BY album_id, chart)
SELECT a.chart AS chart_a, b.chart AS chart_b, count(*) AS shared_albums,
       count(*) / (a.albums + b.albums - count(*)) AS jaccard
FROM links AS a JOIN links AS b ON a.album_id = b.album_id AND a.chart < b.chart
GROUP BY a.chart, b.chart, a.albums, b.albums
