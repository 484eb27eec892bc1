-- uses: filled_results, unit_areas
WITH sums AS (
    SELECT
        hall_id,
        coalesce(area, 'total') AS area_label,
        coalesce(model_name, 'total') AS model_name_label,
        coalesce((isodow(play_date) - 1)::VARCHAR, 'total') AS weekday_label,
        count(*) AS n_results,
        sum(game)::BIGINT AS game,
        sum(medals)::BIGINT AS medals,
        sum(bb)::BIGINT AS bb,
        sum(rb)::BIGINT AS rb
    FROM filled_results
    JOIN models USING (model_id)
    JOIN unit_areas USING (hall_id, unit_no)
    GROUP BY hall_id, CUBE ((area, model_name), isodow(play_date))
)
SELECT
    *,
    round_even((medals + 3 * game) / nullif(3 * game, 0) * 1000, 0) / 1000 AS medal_rate,
    round_even(game / nullif(rb, 0) * 10, 0) / 10 AS rb_odds,
    round_even(game / nullif(bb + rb, 0) * 10, 0) / 10 AS total_odds,
    medals / n_results AS mean_medals
FROM sums
