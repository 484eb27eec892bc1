-- uses: filled_results, load_drop_folder
SELECT
    hall_id,
    strftime(play_date, '%Y-%m') AS month,
    count(*) AS n_rows,
    count(DISTINCT (unit_no, play_date)) AS n_keys,
    count(*) - count(result_id) AS added_rows,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals
FROM (FROM filled_results UNION ALL BY NAME FROM load_drop_folder)
GROUP BY 1, 2
