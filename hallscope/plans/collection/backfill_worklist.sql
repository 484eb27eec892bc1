WITH calendar AS (
    SELECT
        hall_id, hall_name,
        unnest(generate_series(min(play_date), DATE '2026-03-23', INTERVAL 1 DAY))::DATE AS play_date
    FROM halls
    JOIN results USING (hall_id)
    GROUP BY 1, 2
),
missing AS (
    SELECT *, play_date - (row_number() OVER (PARTITION BY hall_id ORDER BY play_date))::INT AS gap
    FROM calendar
    ANTI JOIN results USING (hall_id, play_date)
)
SELECT
    hall_id,
    min(play_date) AS gap_start,
    max(play_date) AS gap_end,
    hall_name,
    DATE '2026-03-24' - gap_end AS days_ago,
    count(*) AS period_days
FROM missing
GROUP BY hall_id, hall_name, gap
