-- uses: family_results
WITH selected AS (
    SELECT
        *,
        strftime(play_date, '%Y-%m') AS month,
        dense_rank() OVER (PARTITION BY hall_id ORDER BY month DESC) AS month_no
    FROM family_results
    WHERE play_date BETWEEN '2017-11-01' AND '2026-03-24'
)
SELECT
    hall_id,
    coalesce(model_name, 'total') AS model_label,
    coalesce(month, 'total') AS month_label,
    coalesce(month_no, 0)::INT AS column_pos,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
FROM selected
GROUP BY hall_id, CUBE (model_name, (month, month_no))
