-- uses: setting_table
WITH cases AS (
    SELECT
        model_name, setting_no, spins,
        1 / total_odds AS p,
        spins * p AS mu,
        sqrt(spins * p * (1 - p)) AS sigma
    FROM (
        SELECT *, unnest(generate_series(1000, 5000, 1000)) AS spins
        FROM setting_table
        WHERE total_odds IS NOT NULL
    )
)
SELECT
    model_name, setting_no, spins, hits, mu, sigma,
    exp(
        lgamma(spins + 1) - lgamma(hits + 1) - lgamma(spins - hits + 1) + hits * ln(p)
            + (spins - hits) * ln(1 - p)
    ) AS probability
FROM (
    SELECT *, unnest(generate_series(floor(mu - 4 * sigma)::BIGINT, floor(mu + 4 * sigma)::BIGINT)) AS hits
    FROM cases
)
WHERE hits BETWEEN 0 AND spins
