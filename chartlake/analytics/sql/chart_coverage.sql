WITH $placings
SELECT chart, chart_id,
       CASE WHEN regexp_full_match(replace(num_entries, ',', ''), '[0-9]{1,9}')
            THEN replace(num_entries, ',', '')::BIGINT END AS declared_entries,
       count(peak) AS placings, count(DISTINCT album_id) AS albums,
       CASE WHEN regexp_full_match(max_pos, '[0-9]{1,9}')
            THEN count(*) FILTER (peak > try_cast(max_pos AS INT)) END AS beyond_max
FROM placings FULL JOIN $catalog USING (chart)
GROUP BY chart, chart_id, num_entries, max_pos
