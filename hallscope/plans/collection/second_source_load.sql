-- uses: second_source_export
WITH newest AS (
    FROM second_source_export
    JOIN (SELECT DISTINCT capture_id, captured_at FROM unit_lists) USING (capture_id)
    WHERE ok
    QUALIFY row_number() OVER (
        PARTITION BY hall_id, unit_no, play_date ORDER BY captured_at DESC, capture_id DESC, row_no
    ) = 1
)
SELECT
    hall_id, unit_no, play_date, capture_id,
    CASE
        WHEN hall_id NOT IN (SELECT hall_id FROM halls) THEN 'unknown_hall'
        WHEN coalesce(canonical_name, newest.model_name, '') = '' THEN 'no_model'
        ELSE 'added'
    END AS status,
    coalesce(canonical_name, newest.model_name) AS model_name,
    game, bb, rb, medals
FROM newest
ANTI JOIN results USING (hall_id, unit_no, play_date)
LEFT JOIN model_aliases ON alias_name = newest.model_name
