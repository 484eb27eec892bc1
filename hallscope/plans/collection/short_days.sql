WITH days AS (
    SELECT
        hall_id, play_date,
        count(*) AS n_rows,
        row_number() OVER (PARTITION BY hall_id ORDER BY play_date) AS day_no
    FROM results
    GROUP BY 1, 2
),
sides AS (
    SELECT hall_id, own.play_date, own.n_rows, list_sort(list(other.n_rows))[count(*) // 2 + 1] AS usual
    FROM days AS own
    JOIN days AS other USING (hall_id)
    WHERE abs(own.day_no - other.day_no) BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, other.day_no < own.day_no
)
SELECT hall_id, play_date, n_rows, min(usual) AS expected_rows, expected_rows - n_rows AS missing_rows
FROM sides
GROUP BY 1, 2, 3
HAVING count(*) = 2 AND missing_rows >= 3 AND 10 * missing_rows >= expected_rows
