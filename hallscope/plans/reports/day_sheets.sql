-- uses: family_results, unit_areas
WITH selected AS (
    SELECT *, day(play_date)::INT AS day_target
    FROM family_results
    JOIN unit_areas USING (hall_id, unit_no)
    WHERE play_date BETWEEN '2025-09-30' AND '2026-03-24' AND day_target IN (9, 19, 29)
)
SELECT
    hall_id, day_target,
    coalesce(unit_no::VARCHAR, 'total') AS unit_label,
    coalesce(play_date::VARCHAR, 'total') AS date_label,
    if(unit_no IS NULL, 'total', any_value(area)) AS area,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    sum(bb)::BIGINT AS bb,
    sum(rb)::BIGINT AS rb,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate,
    round_even(sum(game) / nullif(sum(rb), 0) * 10, 0) / 10 AS rb_odds,
    round_even(sum(game) / nullif(sum(bb + rb), 0) * 10, 0) / 10 AS total_odds
FROM selected
GROUP BY hall_id, day_target, CUBE (unit_no, play_date)
