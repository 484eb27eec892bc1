-- uses: accepted_page_rows, harvest_pages
SELECT
    file_name, page_id, n_versions,
    count(*) AS n_rows,
    count(DISTINCT model_name) AS n_models,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals
FROM harvest_pages
JOIN (
    SELECT file_name, count(DISTINCT page_id) AS n_versions
    FROM accepted_page_rows
    GROUP BY 1
) USING (file_name)
GROUP BY 1, 2, 3
