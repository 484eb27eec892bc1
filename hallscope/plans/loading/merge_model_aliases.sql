WITH moved AS (
    SELECT hall_id, model_name, coalesce(canonical_name, model_name) AS target_name
    FROM results
    JOIN models USING (model_id)
    LEFT JOIN model_aliases ON alias_name = model_name
)
SELECT
    target_name,
    count(*) AS n_results,
    count(*) FILTER (model_name <> target_name) AS n_moved,
    count(DISTINCT model_name) AS n_spellings,
    count(DISTINCT hall_id) AS n_halls,
    target_name NOT IN (SELECT model_name FROM models) AS is_new
FROM moved
GROUP BY 1
