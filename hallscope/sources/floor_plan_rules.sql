-- Every element of every readable floor plan.
WITH elements AS (
    SELECT file_name, unnest(rules) AS rule, generate_subscripts(rules, 1)::INT AS rule_pos
    FROM (SELECT file_name, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS rules FROM area_maps)
)
SELECT
    file_name, rule_pos,
    CASE WHEN json_type(rule, '$.area') = 'VARCHAR' THEN rule ->> '$.area' END AS area,
    CASE
        WHEN json_type(rule, '$.start') LIKE '%BIGINT' THEN try_cast(rule ->> '$.start' AS BIGINT)
    END AS start_unit,
    CASE WHEN json_type(rule, '$.end') LIKE '%BIGINT' THEN try_cast(rule ->> '$.end' AS BIGINT) END AS end_unit,
    coalesce(area IS NOT NULL AND start_unit <= end_unit, false) AS valid
FROM elements
