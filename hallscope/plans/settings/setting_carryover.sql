-- uses: setting_posterior
WITH days AS (
    SELECT hall_id, unit_no, model_id, play_date, round(five_more * 100) >= 50 AS high
    FROM results
    JOIN setting_posterior USING (result_id)
    WHERE scored
)
SELECT
    hall_id,
    count(*) AS n_pairs,
    count(*) FILTER (eve.high AND morrow.high) AS high_high,
    count(*) FILTER (eve.high AND NOT morrow.high) AS high_low,
    count(*) FILTER (NOT eve.high AND morrow.high) AS low_high,
    count(*) FILTER (NOT eve.high AND NOT morrow.high) AS low_low,
    high_high / nullif(high_high + high_low, 0) AS keep_share,
    low_high / nullif(low_high + low_low, 0) AS raise_share
FROM days AS eve
JOIN days AS morrow USING (hall_id, unit_no, model_id)
WHERE morrow.play_date = eve.play_date + 1
GROUP BY 1
