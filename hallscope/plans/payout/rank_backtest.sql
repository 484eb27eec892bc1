-- uses: filled_results
WITH priors AS (
    SELECT hall_id, model_id, unit_no, base.play_date, base.medals, sum(earlier.medals)::BIGINT AS prior
    FROM filled_results AS base
    JOIN filled_results AS earlier USING (hall_id, model_id, unit_no)
    WHERE base.play_date BETWEEN '2026-02-23' AND '2026-03-23'
        AND base.play_date - earlier.play_date BETWEEN 1 AND 7
    GROUP BY ALL
),
cells AS (
    SELECT
        hall_id, model_id,
        (
            row_number() OVER (PARTITION BY hall_id, model_id, play_date ORDER BY prior, unit_no)
        )::INT AS rank_pos,
        play_date::VARCHAR AS date_label,
        unit_no, prior, medals,
        1::BIGINT AS n_days
    FROM priors
)
FROM cells
UNION ALL
SELECT hall_id, model_id, rank_pos, 'total', NULL, NULL, sum(medals)::BIGINT, count(*)
FROM cells
GROUP BY 1, 2, 3
