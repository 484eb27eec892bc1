-- uses: filled_results
SELECT
    hall_id,
    (isodow(play_date) - 1)::INT AS weekday,
    count(DISTINCT play_date) AS n_days,
    count(*) AS n_results,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    avg(medals) AS mean_medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate,
    round_even(sum(game) / nullif(sum(rb), 0) * 10, 0) / 10 AS rb_odds,
    round_even(sum(game) / nullif(sum(bb + rb), 0) * 10, 0) / 10 AS total_odds
FROM filled_results
GROUP BY 1, 2
