-- uses: setting_table
WITH machines AS (
    SELECT
        hall_id, unit_no, model_name,
        unnest([1, 2, 3, 4]) AS n_sigma,
        sum(game)::BIGINT AS spins,
        sum(bb + rb)::BIGINT AS hits,
        1 / total_odds AS p
    FROM results
    JOIN models USING (model_id)
    JOIN setting_table USING (model_name)
    WHERE setting_no = 5 AND total_odds IS NOT NULL AND game > 0 AND bb >= 0 AND rb >= 0
    GROUP BY hall_id, unit_no, model_name, total_odds
)
SELECT
    * EXCLUDE (p),
    spins * p AS mu,
    sqrt(spins * p * (1 - p)) AS sigma,
    mu - n_sigma * sigma AS low_count,
    mu + n_sigma * sigma AS high_count,
    spins / high_count AS best_odds,
    if(low_count > 0, spins / low_count, NULL) AS worst_odds,
    hits BETWEEN low_count AND high_count AS inside
FROM machines
