-- uses: filled_results
SELECT
    hall_id, play_date, hall_name,
    count(*) AS n_rows,
    count(DISTINCT model_id) AS n_models,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
FROM filled_results
JOIN halls USING (hall_id)
GROUP BY hall_id, play_date, hall_name
