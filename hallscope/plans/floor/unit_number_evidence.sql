-- uses: filled_results
WITH fits AS (
    SELECT
        hall_id, game, medals,
        unnest(
            [
                'ends_' || digits[-1],
                if(len(digits) > 1 AND digits[-1] = digits[-2], 'doubled', NULL),
                if(digits[-1] = (play_date::VARCHAR)[-1], 'date_match', NULL)
            ]
        ) AS pattern_name
    FROM (SELECT *, ltrim(unit_no::VARCHAR, '-') AS digits FROM filled_results)
),
patterns AS (
    SELECT
        hall_id, pattern_name,
        count(*) AS n_results,
        sum(game)::BIGINT AS game,
        sum(medals)::BIGINT AS medals
    FROM fits
    WHERE pattern_name IS NOT NULL
    GROUP BY 1, 2
),
whole AS (
    SELECT hall_id, sum(game) AS all_game, sum(medals) AS all_medals
    FROM filled_results
    GROUP BY 1
)
SELECT
    patterns.*,
    round_even((medals + 3 * game) / nullif(3 * game, 0) * 1000, 0) / 1000 AS medal_rate,
    round_even(
        (all_medals - medals + 3 * (all_game - game)) / nullif(3 * (all_game - game), 0) * 1000, 0
    ) / 1000 AS other_rate
FROM patterns
JOIN whole USING (hall_id)
