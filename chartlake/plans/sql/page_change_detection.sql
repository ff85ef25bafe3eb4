SELECT fetch_id, page_year, page_no, lag(fetch_id) OVER w AS previous_fetch_id,
       CASE WHEN html = lag(html) OVER w THEN 'same'
            WHEN html <> lag(html) OVER w THEN 'changed' ELSE 'new' END AS state,
       (length(html) - length(lag(html) OVER w))::INT AS chars_delta
FROM (SELECT DISTINCT ON (fetch_id) * FROM album_pages WHERE status = 200 AND html IS NOT NULL)
WINDOW w AS (PARTITION BY page_year, page_no ORDER BY run_ts, fetch_id)
