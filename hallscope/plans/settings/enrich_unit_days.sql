-- uses: named_results, inferred_grape_odds, setting_posterior, unit_areas
SELECT
    hall_id, unit_no, play_date, hall_name, model_name,
    coalesce(game, 0) AS game,
    coalesce(bb, 0) AS bb,
    coalesce(rb, 0) AS rb,
    coalesce(medals, 0) AS medals,
    coalesce(round_even(game / nullif(bb, 0) * 10, 0) / 10, 0) AS bb_odds,
    coalesce(round_even(game / nullif(rb, 0) * 10, 0) / 10, 0) AS rb_odds,
    coalesce(round_even(game / nullif(bb + rb, 0) * 10, 0) / 10, 0) AS total_odds,
    coalesce(grape_off, 0) AS grape_odds,
    five_more, area,
    year(play_date)::INT AS year,
    strftime(play_date, '%Y-%m') AS month,
    day(play_date)::INT AS day,
    (isodow(play_date) - 1)::INT AS weekday,
    (day(play_date) % 10)::INT AS last_digit,
    (unit_no::VARCHAR)[-1] AS unit_last
FROM named_results
JOIN inferred_grape_odds USING (result_id, model_name)
JOIN setting_posterior USING (result_id)
JOIN unit_areas USING (hall_id, unit_no)
