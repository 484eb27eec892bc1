-- uses: filled_results
SELECT
    strftime(play_date, '%Y-%m') AS month,
    ['hall', 'prefecture', 'country'][1 + grouping(hall_id) + grouping(prefecture_id)] AS scope_kind,
    coalesce(hall_id, prefecture_id, 0) AS scope_id,
    coalesce(hall_name, prefecture_name, 'total') AS scope_name,
    count(DISTINCT hall_id) AS n_halls,
    count(*) AS n_results,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate,
    round_even(sum(game) / nullif(sum(rb), 0) * 10, 0) / 10 AS rb_odds,
    round_even(sum(game) / nullif(sum(bb + rb), 0) * 10, 0) / 10 AS total_odds
FROM filled_results
JOIN halls USING (hall_id)
JOIN prefectures USING (prefecture_id)
GROUP BY 1, ROLLUP ((prefecture_id, prefecture_name), (hall_id, hall_name))
