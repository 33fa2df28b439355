WITH layouts AS (
    SELECT file_id, list(header ORDER BY position) AS headers FROM export_headers GROUP BY file_id
), paired AS (
    SELECT file_id, export_name, headers, lag(file_id) OVER w AS previous_file_id, lag(headers) OVER w AS earlier
    FROM export_files JOIN layouts USING (file_id)
    WINDOW w AS (PARTITION BY export_name ORDER BY delivered_at, file_id)
)
SELECT file_id, export_name, previous_file_id,
    list_sort(list_distinct([h FOR h IN headers IF NOT list_contains(earlier, h)])) AS added,
    list_sort(list_distinct([h FOR h IN earlier IF NOT list_contains(headers, h)])) AS removed,
    [h FOR h IN headers IF list_contains(earlier, h)] <> [h FOR h IN earlier IF list_contains(headers, h)]
        AS reordered
FROM paired WHERE headers <> earlier
