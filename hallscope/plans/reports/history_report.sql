-- uses: enrich_unit_days
WITH selected AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY hall_id, model_name ORDER BY play_date) AS date_no,
        dense_rank() OVER (PARTITION BY hall_id ORDER BY play_date) AS hall_date_no,
        max(play_date) OVER (
            PARTITION BY hall_id, model_name, unit_no
        ) = max(play_date) OVER (PARTITION BY hall_id, model_name) AS installed
    FROM enrich_unit_days
    WHERE contains(model_name, 'ポポラン') AND play_date BETWEEN '2026-02-14' AND '2026-03-24'
),
rolled AS (
    SELECT
        *,
        if(count(*) OVER three = 3, sum(medals) OVER three, NULL)::BIGINT AS rolling3,
        if(count(*) OVER seven = 7, sum(medals) OVER seven, NULL)::BIGINT AS rolling7
    FROM selected
    WINDOW three AS (
        PARTITION BY hall_id, model_name, unit_no ORDER BY date_no RANGE 2 PRECEDING
    ), seven AS (PARTITION BY hall_id, model_name, unit_no ORDER BY date_no RANGE 6 PRECEDING)
)
SELECT
    hall_id, unit_no, play_date, model_name, area,
    (rank() OVER (peers ORDER BY game))::INT AS game_rank,
    if(rolling7 IS NULL, 0, rank() OVER (peers ORDER BY rolling7))::INT AS rank7,
    if(rolling3 IS NULL, 0, rank() OVER (peers ORDER BY rolling3))::INT AS rank3,
    (rank() OVER (peers ORDER BY medals))::INT AS rank1,
    rolling7, rolling3, medals, bb, rb,
    round_even((medals + 3 * game) / nullif(3 * game, 0) * 1000, 0) / 1000 AS medal_rate,
    game, rb_odds, total_odds, grape_odds, five_more
FROM rolled
WINDOW peers AS (PARTITION BY hall_id, model_name, play_date)
QUALIFY installed AND hall_date_no > 6
