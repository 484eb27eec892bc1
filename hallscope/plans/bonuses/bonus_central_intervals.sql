-- uses: setting_table
WITH taken AS (
    SELECT model_name, game, bb, 1 / bb_odds AS p
    FROM results
    JOIN models USING (model_id)
    JOIN setting_table USING (model_name)
    WHERE setting_no = 5 AND bb_odds IS NOT NULL AND game > 0 AND bb >= 0
),
cumulative AS (
    SELECT
        *,
        sum(
            exp(lgamma(game + 1) - lgamma(k + 1) - lgamma(game - k + 1) + k * ln(p) + (game - k) * ln(1 - p))
        ) OVER (PARTITION BY model_name, game ORDER BY k) AS mass
    FROM (
        SELECT *, unnest(generate_series(0, least(game, (2 * game * p + 10)::BIGINT))) AS k
        FROM (SELECT DISTINCT model_name, game, p FROM taken)
    )
),
ranges AS (
    SELECT
        model_name, game, level_pct,
        min(k) FILTER (mass >= (100 - level_pct) / 200) AS low_count,
        min(k) FILTER (mass >= 1 - (100 - level_pct) / 200) AS high_count
    FROM (SELECT *, unnest([50, 60, 70, 80, 90]) AS level_pct FROM cumulative)
    GROUP BY ALL
)
SELECT
    ranges.*,
    game / nullif(high_count, 0) AS best_odds,
    game / nullif(low_count, 0) AS worst_odds,
    count(*) AS n_results,
    count(*) FILTER (bb BETWEEN low_count AND high_count) AS n_inside
FROM ranges
JOIN taken USING (model_name, game)
GROUP BY ALL
