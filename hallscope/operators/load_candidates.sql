-- uses: addressed_files, drop_file_rows
-- The good records of known halls, with their turn for their machine-day and whether they are added.
SELECT
    hall_id, play_date,
    drop_file_rows.* EXCLUDE (status),
    row_number() OVER (PARTITION BY hall_id, unit_no, play_date ORDER BY arrived_at, file_id, row_no) AS turn,
    turn = 1 AND is_stored IS NULL AS added
FROM addressed_files
JOIN drop_file_rows USING (file_id)
LEFT JOIN (
    SELECT DISTINCT hall_id, unit_no, play_date, true AS is_stored
    FROM results
) USING (hall_id, unit_no, play_date)
WHERE status = 'ok' AND hall_id IS NOT NULL
