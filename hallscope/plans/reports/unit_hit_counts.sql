-- uses: family_results, unit_areas
WITH cells AS (
    SELECT
        hall_id, unit_no, area,
        day(play_date) AS day_no,
        round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS rate,
        rate >= 1.05 OR sum(game) = 0 AND sum(medals) > 0 AS hit
    FROM family_results
    JOIN unit_areas USING (hall_id, unit_no)
    WHERE play_date BETWEEN '2025-09-30' AND '2026-02-28'
    GROUP BY hall_id, CUBE ((unit_no, area), day_no)
)
SELECT
    hall_id,
    coalesce(unit_no::VARCHAR, 'total') AS unit_label,
    coalesce(area, 'total') AS area,
    count(day_no) AS n_days,
    count(day_no) FILTER (hit) AS hit_days,
    max(rate) FILTER (day_no IS NULL) AS medal_rate
FROM cells
GROUP BY 1, 2, 3
