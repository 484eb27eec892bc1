-- uses: filled_results, load_drop_folder, harvest_pages
WITH listed AS (
    SELECT
        hall_id,
        prefecture_name || '_' || hall_name AS file_stem,
        (DATE '2026-03-24' - to_months(max(coalesce(extra_months, 0))::INT))::DATE - 38 AS history_start
    FROM halls
    JOIN prefectures USING (prefecture_id)
    JOIN hall_worklist USING (prefecture_name, hall_name)
    GROUP BY 1, 2
),
loaded AS (
    FROM filled_results
    LEFT JOIN models USING (model_id)
    UNION ALL BY NAME
    FROM load_drop_folder
),
harvested AS (
    SELECT hall_id, try_cast(file_name[-14:-5] AS DATE) AS play_date, harvest_pages.*
    FROM harvest_pages
    JOIN listed ON file_stem = file_name[:-16]
    WHERE play_date IS NOT NULL
    QUALIFY bool_and(model_name <> '') OVER (PARTITION BY file_name ORDER BY row_no)
),
stored AS MATERIALIZED (
    FROM loaded
    UNION ALL BY NAME
    FROM harvested
    ANTI JOIN loaded USING (hall_id, unit_no, play_date)
    QUALIFY row_number() OVER (PARTITION BY hall_id, unit_no, play_date ORDER BY row_no) = 1
),
sources AS (
    SELECT *, unnest(['MODEL_RATE', 'ISLAND_RATE', 'UNIT_RATE', 'DAY9', 'DAY19', 'DAY29', 'HISTORY']) AS sheet
    FROM stored
    JOIN listed USING (hall_id)
    WHERE contains(model_name, 'ポポラン')
)
SELECT
    hall_id, sheet,
    count(*) AS source_rows,
    min(play_date) AS first_date,
    max(play_date) AS last_date,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals
FROM sources
WHERE play_date BETWEEN if(sheet = 'HISTORY', history_start, DATE '2025-09-30') AND DATE '2026-03-24'
    AND (sheet NOT LIKE 'DAY%' OR sheet = 'DAY' || day(play_date))
GROUP BY 1, 2
