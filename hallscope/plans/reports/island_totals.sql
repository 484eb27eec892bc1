-- uses: family_results, unit_areas
WITH selected AS (
    SELECT
        *,
        first_value(model_name) OVER (
            PARTITION BY hall_id, area ORDER BY play_date DESC, unit_no
        ) AS island_model
    FROM family_results
    JOIN unit_areas USING (hall_id, unit_no)
)
SELECT
    hall_id, area,
    coalesce(model_name, 'total') AS model_label,
    coalesce(unit_no::VARCHAR, 'total') AS unit_label,
    coalesce(play_date::VARCHAR, 'total') AS date_label,
    island_model,
    sum(game)::BIGINT AS game,
    sum(bb)::BIGINT AS bb,
    sum(rb)::BIGINT AS rb,
    sum(medals)::BIGINT AS medals
FROM selected
GROUP BY hall_id, area, island_model, CUBE ((model_name, unit_no), play_date)
