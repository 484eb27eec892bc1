-- uses: filled_results, unit_areas
WITH corners AS (
    SELECT
        hall_id, unit_no,
        least(
            row_number() OVER (bank ORDER BY unit_no), row_number() OVER (bank ORDER BY unit_no DESC)
        )::INT AS corner_pos
    FROM unit_areas
    WHERE rule_pos IS NOT NULL
    WINDOW bank AS (PARTITION BY hall_id, rule_pos)
)
SELECT
    hall_id, corner_pos,
    count(DISTINCT unit_no) AS n_units,
    count(*) AS n_results,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
FROM filled_results
JOIN corners USING (hall_id, unit_no)
GROUP BY 1, 2
