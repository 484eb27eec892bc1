-- uses: family_results, unit_areas
WITH candidates AS (
    SELECT hall_id, model_name, pick_date, unit_no, sum(medals)::BIGINT AS prior, count(*) AS n_days
    FROM (SELECT *, max(play_date) OVER (PARTITION BY hall_id) + 1 AS pick_date FROM family_results)
    WHERE play_date >= pick_date - 7
    GROUP BY ALL
    HAVING max(play_date) = pick_date - 1
)
SELECT
    hall_id, model_name,
    (row_number() OVER (PARTITION BY hall_id, model_name ORDER BY prior, unit_no))::INT AS pick_no,
    pick_date, unit_no, area, prior, n_days
FROM candidates
JOIN unit_areas USING (hall_id, unit_no)
QUALIFY pick_no <= 3
