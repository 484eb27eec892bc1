-- uses: load_candidates
SELECT
    own.file_id, own.row_no, hall_id, unit_no, play_date,
    kept.file_id AS kept_file_id,
    own.game - kept.game AS game_diff,
    own.bb - kept.bb AS bb_diff,
    own.rb - kept.rb AS rb_diff,
    own.medals - kept.medals AS medals_diff
FROM load_candidates AS own
JOIN (
    FROM results
    UNION ALL BY NAME
    FROM load_candidates
    WHERE added
) AS kept USING (hall_id, unit_no, play_date)
WHERE (game_diff = 0 AND bb_diff = 0 AND rb_diff = 0 AND medals_diff = 0) IS NOT TRUE
