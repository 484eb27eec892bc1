-- uses: second_source_export
WITH newest AS (
    FROM second_source_export
    JOIN (SELECT DISTINCT capture_id, captured_at FROM unit_lists) USING (capture_id)
    WHERE ok
    QUALIFY row_number() OVER (
        PARTITION BY hall_id, unit_no, play_date ORDER BY captured_at DESC, capture_id DESC, row_no
    ) = 1
),
compared AS (
    SELECT
        hall_id, unit_no, play_date, capture_id, result_id,
        newest.game - results.game AS game_diff,
        newest.bb - results.bb AS bb_diff,
        newest.rb - results.rb AS rb_diff,
        newest.medals - results.medals AS medals_diff,
        abs(game_diff) + abs(bb_diff) + abs(rb_diff) + abs(medals_diff) AS distance
    FROM newest
    LEFT JOIN results USING (hall_id, unit_no, play_date)
)
SELECT
    hall_id, unit_no, play_date, capture_id,
    CASE
        WHEN result_id IS NULL THEN 'not_stored'
        WHEN distance IS NULL THEN 'incomplete'
        WHEN distance = 0 THEN 'equal'
        ELSE 'differs'
    END AS status,
    game_diff, bb_diff, rb_diff, medals_diff
FROM compared
