-- uses: island_totals
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY hall_id, area ORDER BY date_label) AS date_no
    FROM island_totals
    WHERE date_label <> 'total'
),
rolled AS (
    SELECT
        hall_id, area, unit_label,
        date_label::DATE AS play_date,
        model_label, game, medals,
        if(count(*) OVER seven = 7, sum(medals) OVER seven, NULL)::BIGINT AS rolling7
    FROM numbered
    WINDOW seven AS (PARTITION BY hall_id, area, model_label, unit_label ORDER BY date_no RANGE 6 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN unit_label = 'total' THEN NULL
        WHEN rolling7 IS NULL THEN 0
        ELSE rank() OVER (PARTITION BY hall_id, area, play_date, unit_label = 'total' ORDER BY rolling7)
    END::INT AS rank7,
    (rank() OVER (PARTITION BY hall_id, area, play_date ORDER BY game))::INT AS game_rank
FROM rolled
