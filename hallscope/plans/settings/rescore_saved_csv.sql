-- uses: enrich_unit_days, setting_table
WITH saved AS (
    SELECT
        hall_id, unit_no, play_date, hall_name, model_name, area, game, bb, rb, medals, grape_odds,
        five_more AS five_more_saved
    FROM enrich_unit_days
),
logs AS (
    SELECT
        hall_id, unit_no, play_date, setting_no,
        rb * ln(game / rb_odds) - game / rb_odds - lgamma(rb + 1)
            + (bb + rb) * ln(game / total_odds) - game / total_odds - lgamma(bb + rb + 1)
            + coalesce(grapes * ln(game / grape_odds) - game / grape_odds - lgamma(grapes + 1), 0) AS log_l
    FROM (SELECT * EXCLUDE (grape_odds), round_even(game / nullif(grape_odds, 0), 0) AS grapes FROM saved)
    JOIN setting_table USING (model_name)
    WHERE usable AND game >= 5000 AND rb >= 0 AND bb + rb >= 0 AND coalesce(grapes, 0) >= 0
),
shares AS (
    SELECT *, exp(log_l - best) / sum(exp(log_l - best)) OVER (PARTITION BY hall_id, unit_no, play_date) AS q
    FROM (SELECT *, max(log_l) OVER (PARTITION BY hall_id, unit_no, play_date) AS best FROM logs)
    WHERE best >= -745
),
scores AS (
    SELECT hall_id, unit_no, play_date, sum(round_even(q * 100, 0)) / 100 AS score
    FROM shares
    WHERE setting_no >= 5
    GROUP BY ALL
)
SELECT saved.*, coalesce(score, 0) AS five_more_new
FROM saved
LEFT JOIN scores USING (hall_id, unit_no, play_date)
