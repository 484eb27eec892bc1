-- uses: filled_results
SELECT
    hall_id,
    strftime(play_date, '%Y-%m') AS month,
    coalesce(model_name, 'total') AS model_label,
    count(*) AS n_results,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    sum(bb)::BIGINT AS bb,
    sum(rb)::BIGINT AS rb,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate,
    round_even(sum(game) / nullif(sum(rb), 0) * 10, 0) / 10 AS rb_odds,
    round_even(sum(game) / nullif(sum(bb + rb), 0) * 10, 0) / 10 AS total_odds
FROM filled_results
JOIN halls USING (hall_id)
JOIN models USING (model_id)
GROUP BY 1, 2, ROLLUP (model_name)
