WITH runs AS (
    SELECT hall_id, max(play_date) + 1 AS run_date, date_trunc('month', run_date)::DATE AS month_start
    FROM results
    GROUP BY 1
),
windows AS (
    SELECT
        hall_id,
        unnest(['rate', 'half_year', 'history', 'predict', 'two_months']) AS period_name,
        run_date,
        unnest(
            [
                (month_start - INTERVAL 5 MONTH)::DATE - 1,
                (month_start - INTERVAL 6 MONTH)::DATE,
                run_date - 38,
                (month_start - INTERVAL 1 MONTH)::DATE - 6,
                (month_start - INTERVAL 1 MONTH)::DATE
            ]
        ) AS start_date,
        unnest([month_start - 1, run_date, run_date, run_date, last_day(run_date)]) AS end_date
    FROM runs
)
SELECT
    windows.*,
    end_date - start_date + 1 AS days_expected,
    count(DISTINCT play_date) FILTER (play_date BETWEEN start_date AND end_date) AS days_present,
    count(*) FILTER (play_date BETWEEN start_date AND end_date) AS n_rows
FROM windows
JOIN results USING (hall_id)
GROUP BY ALL
