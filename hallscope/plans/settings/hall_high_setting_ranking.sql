-- uses: family_results, setting_posterior
WITH sums AS (
    SELECT
        hall_id, hall_name, prefecture_id,
        count(*) AS n_results,
        avg(game) AS mean_game,
        count(*) FILTER (scored) AS n_scored,
        avg(p6) FILTER (scored) AS mean_p6,
        avg(five_more) FILTER (scored) AS mean_five_more,
        sum(round(p6 * 100)::BIGINT) AS hundredths
    FROM family_results
    JOIN halls USING (hall_id)
    JOIN setting_posterior USING (result_id)
    GROUP BY ALL
    HAVING n_scored > 0
)
SELECT
    * EXCLUDE (hundredths),
    (
        SELECT 1 + count(*)
        FROM sums AS other
        WHERE other.prefecture_id = own.prefecture_id
            AND other.hundredths * own.n_scored > own.hundredths * other.n_scored
    )::INT AS prefecture_rank
FROM sums AS own
