-- uses: floor_plan_rules
WITH seats AS (
    SELECT DISTINCT
        hall_id, unit_no,
        coalesce(
            file_name, (SELECT file_name FROM area_maps WHERE file_name = 'other_area_map.json')
        ) AS map_file
    FROM results
    JOIN halls USING (hall_id)
    LEFT JOIN area_maps ON file_name = hall_name || '_area_map.json'
)
SELECT
    hall_id, unit_no, map_file,
    coalesce(arg_min(area, rule_pos), 'その他') AS area,
    min(rule_pos) AS rule_pos
FROM seats
LEFT JOIN (
    FROM floor_plan_rules
    WHERE valid
) ON file_name = map_file AND unit_no BETWEEN start_unit AND end_unit
GROUP BY 1, 2, 3
