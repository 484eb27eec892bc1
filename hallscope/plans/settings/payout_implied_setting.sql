-- uses: setting_table
WITH played AS (
    SELECT
        *,
        game BETWEEN 1 AND 20000
        AND coalesce(bb, 0) BETWEEN 0 AND game
        AND coalesce(rb, 0) BETWEEN 0 AND game
        AND medals BETWEEN -3.0 * game AND 3.0 * game + 480.0 * (coalesce(bb, 0)::DOUBLE + coalesce(rb, 0)) AS possible
    FROM results
    JOIN models USING (model_id)
    WHERE game <> 0 AND medals IS NOT NULL
),
sums AS (
    SELECT
        hall_id, model_name,
        count(*) FILTER (possible) AS n_results,
        count(*) FILTER (NOT possible) AS n_left_out,
        (sum(game) FILTER (possible))::BIGINT AS game,
        (sum(medals) FILTER (possible))::BIGINT AS medals,
        sum(medals + 3 * game) FILTER (possible) / sum(3 * game) FILTER (possible) * 100 AS paid_pct
    FROM played
    GROUP BY hall_id, model_name
    HAVING bool_or(possible AND medals <> 0)
)
SELECT sums.*, setting_no, payout_pct AS published_pct
FROM sums
JOIN setting_table USING (model_name)
WHERE payout_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hall_id, model_name ORDER BY abs(paid_pct - payout_pct), setting_no) = 1
