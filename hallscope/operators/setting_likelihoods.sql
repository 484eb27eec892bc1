-- uses: inferred_grape_odds, setting_table
-- The unrounded probability q of each usable setting, for the results that are scored.
WITH counted AS (
    SELECT results.*, model_name, round_even(game / nullif(grape_off, 0), 0) AS grapes
    FROM results
    JOIN inferred_grape_odds USING (result_id)
    WHERE game >= 5000 AND rb >= 0 AND bb + rb >= 0
),
logs AS (
    SELECT
        result_id, hall_id, unit_no, model_id, play_date, setting_no,
        rb * ln(game / rb_odds) - game / rb_odds - lgamma(rb + 1)
            + (bb + rb) * ln(game / total_odds) - game / total_odds - lgamma(bb + rb + 1)
            + coalesce(grapes * ln(game / grape_odds) - game / grape_odds - lgamma(grapes + 1), 0) AS log_l
    FROM counted
    JOIN setting_table USING (model_name)
    WHERE usable AND coalesce(grapes, 0) >= 0
)
SELECT * EXCLUDE (log_l, best), exp(log_l - best) / sum(exp(log_l - best)) OVER (PARTITION BY result_id) AS q
FROM (SELECT *, max(log_l) OVER (PARTITION BY result_id) AS best FROM logs)
WHERE best >= -745
