-- uses: family_results, unit_areas
WITH lines AS (
    SELECT
        hall_id,
        day(play_date) AS day_no,
        game, medals,
        unnest(['MODEL_RATE', 'ISLAND_RATE', 'UNIT_RATE']) AS sheet,
        unnest([model_name, area, unit_no::VARCHAR]) AS line
    FROM family_results
    JOIN unit_areas USING (hall_id, unit_no)
    WHERE play_date BETWEEN '2025-09-30' AND '2026-02-28'
)
SELECT
    hall_id, sheet,
    coalesce(line, 'total') AS row_label,
    coalesce(day_no::VARCHAR, 'total') AS day_label,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
FROM lines
GROUP BY hall_id, sheet, CUBE (line, day_no)
