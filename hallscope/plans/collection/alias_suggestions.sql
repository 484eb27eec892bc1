-- uses: second_source_export
WITH spelled AS (
    SELECT DISTINCT hall_id, unit_no, play_date, model_name AS alias_name
    FROM second_source_export
    WHERE ok AND model_name IS NOT NULL
),
votes AS (
    SELECT
        alias_name, model_name,
        count(*) AS n_matches,
        n_matches / sum(n_matches) OVER (PARTITION BY alias_name) AS match_share
    FROM spelled
    JOIN results USING (hall_id, unit_no, play_date)
    JOIN models USING (model_id)
    GROUP BY alias_name, model_name
    QUALIFY row_number() OVER (PARTITION BY alias_name ORDER BY n_matches DESC, model_name) = 1
)
SELECT alias_name, model_name AS suggested_name, n_matches, match_share, canonical_name AS listed_name
FROM votes
LEFT JOIN model_aliases USING (alias_name)
WHERE model_name <> alias_name
