WITH unparsed AS $newest_tokens,
$parsed,
measured AS (
    SELECT page_year, posicao::INT AS page_rank, coalesce(entries, 0) AS entries
    FROM $newest_bronze LEFT JOIN (SELECT row_id, count(peak) AS entries FROM parsed GROUP BY row_id) USING (row_id)
    WHERE regexp_full_match(posicao, '[0-9]{1,9}')
),
ranked AS (
    SELECT page_year, (rank() OVER by_rank + count(*) OVER by_rank) / 2 AS x,
           (rank() OVER by_entries + count(*) OVER by_entries) / 2 AS y
    FROM measured
    WINDOW by_rank AS (PARTITION BY page_year ORDER BY page_rank),
           by_entries AS (PARTITION BY page_year ORDER BY entries)
)
SELECT page_year, count(*) AS albums,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS spearman
FROM ranked
GROUP BY page_year
