SELECT
    result_id, hall_id, unit_no, play_date,
    bb / nullif(game, 0) AS bb_prob,
    rb / nullif(game, 0) AS rb_prob,
    (bb + rb) / nullif(game, 0) AS total_prob,
    round_even((medals + 3 * game) / nullif(3 * game, 0) * 1000, 0) / 1000 AS medal_rate
FROM results
