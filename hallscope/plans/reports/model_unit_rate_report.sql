-- uses: family_results
WITH selected AS (
    SELECT *, day(play_date) AS day_no
    FROM family_results
    WHERE play_date BETWEEN '2025-09-01' AND '2026-03-24'
),
cells AS (
    SELECT
        hall_id,
        coalesce(model_name, 'total') AS model_label,
        coalesce(unit_no::VARCHAR, 'total') AS unit_label,
        coalesce(day_no::VARCHAR, 'total') AS day_label,
        round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate,
        day_no IS NOT NULL AND (medal_rate >= 1.05 OR sum(game) = 0 AND sum(medals) > 0) AS hit
    FROM selected
    GROUP BY hall_id, CUBE ((model_name, unit_no), day_no)
),
tested AS (
    SELECT hall_id, coalesce(list_sort(list(DISTINCT day_no))[2]::VARCHAR, 'total') AS tested_label
    FROM selected
    GROUP BY 1
)
SELECT cells.* EXCLUDE (hit), count(*) FILTER (hit) OVER line AS hit_days
FROM cells
JOIN tested USING (hall_id)
WINDOW line AS (PARTITION BY hall_id, model_label, unit_label)
QUALIFY bool_or(day_label = tested_label AND medal_rate IS NOT NULL) OVER line
