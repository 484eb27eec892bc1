-- uses: model_constants
WITH inferred AS (
    SELECT
        result_id, model_name,
        list_transform(
            [
                medals + 3 * game - bb * pay_bb - rb * pay_rb - game * pay_replay - game * cherry_off,
                medals + 3 * game - bb * pay_bb - rb * pay_rb - game * pay_replay - game * cherry_on,
                medals + 3 * game - bb * coalesce(pay_bb, 240)
                    - rb * coalesce(pay_rb, 95) - game * coalesce(pay_replay, 0.4)
                    - game * coalesce(cherry_off, 0.06)
            ],
            lambda balance: if(abs(balance) > 1e-6, round_even(8 * game / balance * 100, 0) / 100, NULL)
        ) AS odds
    FROM results
    JOIN models USING (model_id)
    LEFT JOIN model_constants USING (model_name)
)
SELECT result_id, model_name, odds[1] AS grape_off, odds[2] AS grape_on, odds[3] AS grape_default
FROM inferred
