-- uses: accepted_page_rows
SELECT * EXCLUDE (fetched_at)
FROM accepted_page_rows
QUALIFY rank() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, page_id DESC) = 1
