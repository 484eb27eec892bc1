SELECT hall_id, play_date AS missing_date, hall_name, count(*) OVER (PARTITION BY hall_id) AS n_missing
FROM (
    SELECT *, unnest(generate_series(DATE '2025-08-01', DATE '2026-03-23', INTERVAL 1 DAY))::DATE AS play_date
    FROM halls
)
ANTI JOIN results USING (hall_id, play_date)
