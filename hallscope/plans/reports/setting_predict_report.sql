-- uses: family_results, setting_posterior
WITH selected AS (
    SELECT *, (dense_rank() OVER (PARTITION BY hall_id ORDER BY play_date DESC))::INT AS date_pos
    FROM family_results
    WHERE play_date BETWEEN '2026-01-26' AND '2026-03-24' AND day(play_date) % 10 IN (1, 5)
)
SELECT hall_id, unit_no, play_date, model_name, date_pos, five_more
FROM selected
JOIN setting_posterior USING (result_id)
QUALIFY bool_or(date_pos = 2) OVER (PARTITION BY hall_id, model_name, unit_no)
