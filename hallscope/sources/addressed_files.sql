-- Every delivery with the day, prefecture and hall that its name gives, and that hall's id.
WITH parts AS (
    SELECT
        *,
        regexp_extract(
            file_name, '(?s)^([^_]+)_(.+)_(\d{4}-\d\d-\d\d)\.csv$', ['prefecture', 'hall', 'day']
        ) AS part
    FROM drop_files
),
dated AS (
    SELECT
        * EXCLUDE (part),
        try_cast(part.day AS DATE) AS play_date,
        if(play_date IS NULL, NULL, part.prefecture) AS prefecture_name,
        if(play_date IS NULL, NULL, part.hall) AS hall_name
    FROM parts
)
SELECT dated.*, hall_id
FROM dated
LEFT JOIN (FROM halls JOIN prefectures USING (prefecture_id)) USING (prefecture_name, hall_name)
