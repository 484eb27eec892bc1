-- uses: addressed_files
SELECT
    coalesce(prefecture_name, '') AS prefecture_name,
    coalesce(hall_name, '') AS hall_name,
    count(*) AS n_files,
    count(DISTINCT file_name) AS n_names,
    min(play_date) AS first_date,
    max(play_date) AS last_date,
    sum(strlen(body))::BIGINT AS n_bytes
FROM addressed_files
WHERE ends_with(file_name, '.csv')
GROUP BY 1, 2
