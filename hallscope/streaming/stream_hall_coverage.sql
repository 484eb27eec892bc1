WITH stretches AS (
    SELECT
        hall_id,
        min(play_date) AS first_date,
        max(play_date) AS last_date,
        count(DISTINCT play_date) AS n_days,
        count(*) AS n_results
    FROM (
        SELECT *, play_date - (dense_rank() OVER (PARTITION BY hall_id ORDER BY play_date))::INT AS stretch
        FROM results
    )
    GROUP BY hall_id, stretch
)
SELECT *, lead(first_date) OVER (PARTITION BY hall_id ORDER BY first_date) - last_date - 1 AS gap_after
FROM stretches
