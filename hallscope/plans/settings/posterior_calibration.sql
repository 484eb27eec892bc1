-- uses: setting_posterior
WITH known AS (
    SELECT hall_id, unit_no, play_date, (min(setting_no) >= 5)::INT AS high
    FROM setting_labels
    WHERE setting_no BETWEEN 1 AND 6
    GROUP BY ALL
    HAVING count(DISTINCT setting_no) = 1
)
SELECT
    model_name,
    least(round(five_more * 100)::INT // 10, 9) AS band_no,
    count(*) AS n_results,
    sum(high)::BIGINT AS n_high,
    avg(high) AS high_share,
    avg(five_more) AS mean_five_more,
    avg((five_more - high) ** 2) AS brier
FROM results
JOIN known USING (hall_id, unit_no, play_date)
JOIN setting_posterior USING (result_id)
JOIN models USING (model_id)
WHERE scored
GROUP BY 1, 2
