-- uses: named_results, unit_areas
WITH floor AS (
    SELECT *, count(*) OVER (PARTITION BY hall_id, area, model_name) AS model_units
    FROM (FROM named_results QUALIFY play_date = max(play_date) OVER (PARTITION BY hall_id))
    JOIN unit_areas USING (hall_id, unit_no)
)
SELECT
    hall_id, area, play_date,
    count(*) AS n_units,
    min(unit_no) AS first_unit,
    max(unit_no) AS last_unit,
    count(*) - count(rule_pos) AS n_uncovered,
    count(DISTINCT model_name) AS n_models,
    first(model_name ORDER BY model_units DESC, unit_no) AS main_model,
    count(*) - max(model_units) AS n_strays
FROM floor
GROUP BY 1, 2, 3
