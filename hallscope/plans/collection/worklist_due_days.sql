-- uses: hall_lookup
WITH asked AS (
    SELECT hall_id, entry_id, DATE '2026-03-24' - age::INT AS play_date
    FROM hall_worklist
    JOIN hall_lookup USING (entry_id)
    JOIN generate_series(1, DATE '2026-03-24' - DATE '2000-01-01') AS ages(age)
        ON age >= days_ago AND age - days_ago < period_days
    WHERE hall_id IS NOT NULL AND days_ago >= 1
)
SELECT
    hall_id,
    play_date AS due_date,
    count(*) AS n_entries,
    min(entry_id) AS first_entry_id,
    coalesce(n_stored, 0) AS stored_units,
    n_stored IS NULL AS to_fetch
FROM asked
LEFT JOIN (SELECT hall_id, play_date, count(*) AS n_stored FROM results GROUP BY ALL) USING (hall_id, play_date)
GROUP BY hall_id, play_date, n_stored
