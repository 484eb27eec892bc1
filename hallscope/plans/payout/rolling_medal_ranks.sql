-- uses: filled_results
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY hall_id, model_id ORDER BY play_date) AS date_no
    FROM filled_results
),
rolled AS (
    SELECT
        hall_id, unit_no, play_date, model_id, medals,
        if(count(*) OVER three = 3, sum(medals) OVER three, NULL)::BIGINT AS rolling3,
        if(count(*) OVER five = 5, sum(medals) OVER five, NULL)::BIGINT AS rolling5,
        if(count(*) OVER seven = 7, sum(medals) OVER seven, NULL)::BIGINT AS rolling7
    FROM numbered
    WINDOW three AS (
        PARTITION BY hall_id, model_id, unit_no ORDER BY date_no RANGE 2 PRECEDING
    ), five AS (
        PARTITION BY hall_id, model_id, unit_no ORDER BY date_no RANGE 4 PRECEDING
    ), seven AS (PARTITION BY hall_id, model_id, unit_no ORDER BY date_no RANGE 6 PRECEDING)
)
SELECT
    *,
    (rank() OVER (peers ORDER BY medals))::INT AS rank1,
    if(rolling3 IS NULL, 0, rank() OVER (peers ORDER BY rolling3))::INT AS rank3,
    if(rolling5 IS NULL, 0, rank() OVER (peers ORDER BY rolling5))::INT AS rank5,
    if(rolling7 IS NULL, 0, rank() OVER (peers ORDER BY rolling7))::INT AS rank7
FROM rolled
WINDOW peers AS (PARTITION BY hall_id, model_id, play_date)
