-- uses: family_results
WITH selected AS (
    SELECT *, dense_rank() OVER (PARTITION BY hall_id ORDER BY play_date DESC) AS date_pos
    FROM family_results
    WHERE play_date BETWEEN '2026-02-01' AND '2026-03-31'
),
cells AS (
    SELECT
        hall_id,
        coalesce(model_name, 'total') AS model_label,
        coalesce(unit_no::VARCHAR, 'total') AS unit_label,
        coalesce(play_date::VARCHAR, 'total') AS date_label,
        date_pos,
        unnest(['MODEL_RATE_HISTORY', 'RB_RATE_HISTORY']) AS sheet,
        unnest([1000, 10]) AS scale,
        unnest([sum(medals + 3 * game), sum(game)]) AS dividend,
        unnest([sum(3 * game), sum(rb)]) AS divisor
    FROM selected
    GROUP BY hall_id, CUBE ((model_name, unit_no), (play_date, date_pos))
)
SELECT
    hall_id, sheet, model_label, unit_label, date_label,
    round_even(dividend / nullif(divisor, 0) * scale, 0) / scale AS rate
FROM cells
QUALIFY bool_or(date_pos = 2 AND (dividend <> 0 OR divisor <> 0)) OVER (
    PARTITION BY hall_id, sheet, model_label, unit_label
)
