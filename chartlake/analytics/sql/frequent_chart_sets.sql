WITH RECURSIVE $placings,
total AS (SELECT count(DISTINCT album_id) AS baskets FROM placings),
links AS (
    SELECT album_id, chart, count(*) OVER (PARTITION BY chart) / (SELECT baskets FROM total) AS share
    FROM placings GROUP BY album_id, chart
),
sets AS (
    SELECT album_id, [chart] AS charts, share AS by_chance FROM links
    UNION ALL
    SELECT album_id, list_append(charts, chart), by_chance * share
    FROM sets JOIN links USING (album_id)
    WHERE chart > charts[-1] AND len(charts) < 4
    QUALIFY count(*) OVER (PARTITION BY charts, chart) >= (SELECT greatest(5, baskets / 200) FROM total)
)
SELECT array_to_string(charts, ', ') AS chart_set, len(charts)::INT AS set_size, count(*) AS albums,
       count(*) / (SELECT baskets FROM total) / min(by_chance) AS lift
FROM sets
WHERE len(charts) > 1
GROUP BY charts
