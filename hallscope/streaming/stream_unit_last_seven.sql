-- uses: filled_results
SELECT
    hall_id, unit_no,
    count(*) AS n_results,
    max(play_date) AS last_date,
    arg_max(model_id, play_date) AS model_id,
    arg_max(medals, play_date) AS last_medals,
    if(count(*) >= 3, sum(medals) FILTER (age <= 3), NULL)::BIGINT AS sum3,
    if(count(*) >= 7, sum(medals) FILTER (age <= 7), NULL)::BIGINT AS sum7,
    min(play_date) FILTER (age = 7) AS from_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY hall_id, unit_no ORDER BY play_date DESC) AS age
    FROM filled_results
)
GROUP BY 1, 2
