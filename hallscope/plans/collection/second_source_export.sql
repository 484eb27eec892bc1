WITH texts AS (
    SELECT
        *,
        generate_subscripts(row_texts, 1) AS row_no,
        regexp_extract_all(replace(unnest(row_texts), '1/', ''), '[^\s\v\x85\p{Z}]+') AS fields
    FROM (SELECT DISTINCT * FROM unit_lists)
),
parsed AS (
    SELECT
        *,
        list_transform(
            fields[1:5], lambda field: try_cast(regexp_extract(field, '^[+-]?\d+$') AS BIGINT)
        ) AS counts,
        list_transform(
            fields[6:8], lambda field: try_cast(regexp_extract(field, '^\d+(\.\d+)?$') AS DOUBLE)
        ) AS odds
    FROM texts
)
SELECT
    capture_id, row_no, hall_id, play_date, model_name,
    coalesce(len(fields) = 8 AND list_count(counts) = 5, false) AS ok,
    if(ok, counts[1], NULL) AS unit_no,
    if(ok, counts[2], NULL) AS game,
    if(ok, counts[3], NULL) AS bb,
    if(ok, counts[4], NULL) AS rb,
    if(ok, counts[5], NULL) AS medals,
    if(ok, odds[1], NULL) AS bb_odds,
    if(ok, odds[2], NULL) AS rb_odds,
    if(ok, odds[3], NULL) AS total_odds
FROM parsed
