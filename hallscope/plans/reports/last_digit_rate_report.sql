-- uses: family_results
WITH selected AS (
    SELECT *, day(play_date) % 10 AS digit
    FROM family_results
    WHERE play_date BETWEEN '2025-09-01' AND '2026-03-24'
),
cells AS (
    SELECT
        hall_id,
        coalesce(model_name, 'total') AS model_label,
        coalesce(digit::VARCHAR, 'total') AS digit_label,
        sum(game)::BIGINT AS game,
        sum(medals)::BIGINT AS medals,
        round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
    FROM selected
    GROUP BY hall_id, CUBE (model_name, digit)
),
tested AS (
    SELECT hall_id, coalesce(list_sort(list(DISTINCT digit))[2]::VARCHAR, 'total') AS tested_label
    FROM selected
    GROUP BY 1
)
SELECT cells.*
FROM cells
JOIN tested USING (hall_id)
QUALIFY bool_or(
    digit_label = tested_label AND (game <> 0 OR medals <> 0)
) OVER (PARTITION BY hall_id, model_label)
