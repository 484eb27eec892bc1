-- uses: setting_table
WITH taken AS (
    SELECT model_name, game, bb, 1 / bb_odds AS p
    FROM results
    JOIN models USING (model_id)
    JOIN setting_table USING (model_name)
    WHERE setting_no = 5 AND bb_odds IS NOT NULL AND game >= 5000 AND bb BETWEEN 0 AND game
),
shown AS (
    SELECT model_name, unnest(generate_series(greatest(min(bb) - 5, 0), max(bb) + 5)) AS hits
    FROM taken
    GROUP BY 1
),
shares AS (
    SELECT
        model_name, hits,
        count(*) FILTER (bb = hits) AS n_results,
        n_results / count(*) AS observed_share,
        avg(
            CASE
                WHEN hits > game THEN 0
                ELSE exp(
                    lgamma(game + 1) - lgamma(hits + 1) - lgamma(game - hits + 1)
                        + hits * ln(p) + (game - hits) * ln(1 - p)
                )
            END
        ) AS mean
    FROM shown
    JOIN taken USING (model_name)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (mean), if(mean < 1e-12, 0, mean) AS expected_share
FROM shares
