WITH vetted AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN items IS NULL THEN 'bad_data'
        WHEN NOT goes_on THEN 'last'
        WHEN next_cursor IS NULL THEN 'no_cursor'
        WHEN page_no > min(page_no)
            OVER (PARTITION BY portal_id, snapshot_id, dataset, next_cursor) THEN 'repeated_cursor'
        WHEN page_no + 1 = lead(page_no)
            OVER (PARTITION BY portal_id, snapshot_id, dataset ORDER BY page_no) THEN 'ok'
        ELSE 'next_missing' END AS verdict
    FROM logged_pages
)
SELECT portal_id, snapshot_id, dataset, page_no, verdict,
    if(readable, len(items), NULL)::INT AS records,
    if(next_cursor IS NULL, NULL, array_to_string(names, ',')) AS cursor_keys
FROM vetted
