SELECT
    hall_id,
    strftime(play_date, '%Y-%m') AS month,
    hall_name IS NOT NULL AS hall_known,
    count(*) AS n_rows,
    count(*) - count(model_name) AS n_unknown_model,
    count(*) FILTER (game IS NULL OR bb IS NULL OR rb IS NULL OR medals IS NULL) AS n_null,
    count(*) FILTER (game < 0 OR bb < 0 OR rb < 0) AS n_negative,
    count(*) FILTER (game = 0 AND medals <> 0) AS n_idle_payout,
    count(*) FILTER (game > 0 AND medals < -3 * game) AS n_impossible_loss,
    count(*) FILTER (game > 0 AND medals = 0) AS n_zero_medals
FROM results
LEFT JOIN halls USING (hall_id)
LEFT JOIN models USING (model_id)
GROUP BY 1, 2, 3
