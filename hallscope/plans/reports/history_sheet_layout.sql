-- uses: family_results, unit_areas
WITH units AS (
    SELECT
        hall_id, model_name, play_date,
        min(unit_no) OVER (PARTITION BY hall_id, model_name) AS first_unit,
        area, unit_no
    FROM (
        FROM family_results
        WHERE play_date BETWEEN '2026-02-14' AND '2026-03-24'
        QUALIFY play_date = max(play_date) OVER (PARTITION BY hall_id, model_name)
    )
    JOIN unit_areas USING (hall_id, unit_no)
),
lines AS (
    SELECT
        hall_id, model_name, area, unit_no,
        row_number() OVER (PARTITION BY hall_id ORDER BY play_date DESC, first_unit, area, unit_no) AS line_no
    FROM units
    GROUP BY hall_id, model_name, play_date, first_unit, ROLLUP (area, unit_no)
)
SELECT
    hall_id, line_no,
    CASE WHEN area IS NULL THEN 'model_gap' WHEN unit_no IS NULL THEN 'area_gap' ELSE 'unit' END AS line_kind,
    if(unit_no IS NULL, NULL, model_name) AS model_name,
    if(unit_no IS NULL, NULL, area) AS area,
    unit_no
FROM lines
