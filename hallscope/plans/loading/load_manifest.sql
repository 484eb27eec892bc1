-- uses: addressed_files, drop_file_rows, load_candidates
WITH records AS (
    SELECT file_id, count(*) FILTER (status <> 'ok') AS n_rejected
    FROM drop_file_rows
    GROUP BY 1
),
outcomes AS (
    SELECT file_id, count(*) FILTER (added) AS n_added, count(*) FILTER (NOT added) AS n_ignored
    FROM load_candidates
    GROUP BY 1
)
SELECT
    file_id,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN play_date IS NULL THEN 'bad_name'
        WHEN hall_id IS NULL THEN 'unknown_hall'
        WHEN n_rejected IS NULL THEN 'empty'
        WHEN n_rejected > 0 THEN 'failed'
        ELSE 'loaded'
    END AS status,
    hall_id,
    if(hall_id IS NULL, NULL, play_date) AS play_date,
    coalesce(n_added, 0) AS rows_added,
    coalesce(n_ignored, 0) AS rows_ignored,
    if(hall_id IS NULL, 0, coalesce(n_rejected, 0)) AS rows_rejected
FROM addressed_files
LEFT JOIN records USING (file_id)
LEFT JOIN outcomes USING (file_id)
