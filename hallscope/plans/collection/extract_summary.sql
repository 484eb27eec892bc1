-- uses: named_results, unit_areas
SELECT
    hall_id,
    count(result_id) AS n_rows,
    min(play_date) AS first_date,
    max(play_date) AS last_date,
    count(DISTINCT play_date) AS n_days,
    count(DISTINCT unit_no) AS n_units,
    list_sort(list_distinct(list(model_name))) AS model_names,
    list_sort(list_distinct(list(area))) AS areas
FROM halls
LEFT JOIN (FROM named_results JOIN unit_areas USING (hall_id, unit_no)) USING (hall_id)
GROUP BY 1
