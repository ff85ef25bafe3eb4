SELECT run_ts, page_year, page_no, fetch_id, status,
       coalesce(status = 200, false) AS kept, coalesce(error <> 'ssl', false) AS fatal
FROM album_pages
QUALIFY row_number() OVER (PARTITION BY run_ts, page_year, page_no ORDER BY fetch_id DESC) = 1
