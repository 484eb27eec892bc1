-- uses: filled_results
WITH spells AS (
    SELECT
        hall_id, unit_no, model_id,
        min(play_date) AS first_date,
        max(play_date) AS last_date,
        count(*) AS n_results,
        sum(game)::BIGINT AS game,
        sum(medals)::BIGINT AS medals
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY hall_id, unit_no ORDER BY play_date)
                - row_number() OVER (
                    PARTITION BY hall_id, unit_no, model_id ORDER BY play_date
                ) AS others_before
        FROM filled_results
    )
    GROUP BY hall_id, unit_no, model_id, others_before
)
SELECT
    hall_id, unit_no,
    (row_number() OVER seat)::INT AS spell_no,
    model_id, first_date, last_date,
    lead(first_date) OVER seat AS replaced_on,
    n_results, game, medals
FROM spells
WINDOW seat AS (PARTITION BY hall_id, unit_no ORDER BY first_date)
