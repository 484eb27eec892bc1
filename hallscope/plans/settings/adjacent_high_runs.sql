-- uses: filled_results, setting_posterior
WITH high AS (
    SELECT
        *,
        lag(unit_no) OVER (PARTITION BY hall_id, play_date ORDER BY unit_no) IS DISTINCT FROM unit_no
            - 1 AS opens
    FROM filled_results
    JOIN setting_posterior USING (result_id)
    WHERE round(five_more * 100) >= 50
)
SELECT
    hall_id, play_date, first_unit,
    max(unit_no) AS last_unit,
    count(*) AS n_units,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    avg(five_more) AS mean_five_more
FROM (
    SELECT *, max(unit_no) FILTER (opens) OVER (PARTITION BY hall_id, play_date ORDER BY unit_no) AS first_unit
    FROM high
)
GROUP BY 1, 2, 3
HAVING count(*) >= 3
