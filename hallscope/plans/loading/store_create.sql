WITH stored AS (
    SELECT 'prefectures' AS table_name, count(*) AS n, max(id) AS max_id
    FROM (SELECT min(prefecture_id) AS id FROM prefectures GROUP BY prefecture_name)
    UNION ALL
    SELECT 'halls', count(*), max(id)
    FROM (SELECT min(hall_id) AS id FROM halls GROUP BY hall_name, prefecture_id)
    UNION ALL
    SELECT 'models', count(*), max(id)
    FROM (SELECT min(model_id) AS id FROM models GROUP BY model_name)
    UNION ALL
    SELECT 'results', count(*), max(id)
    FROM (SELECT min(result_id) AS id FROM results GROUP BY hall_id, unit_no, play_date)
)
SELECT table_name, n AS first_added, 0::BIGINT AS second_added, n AS stored_rows, max_id
FROM stored
