-- The payout constants of the models that publish all five.
SELECT
    model_name,
    try_cast(pays ->> 'bb' AS DOUBLE) AS pay_bb,
    try_cast(pays ->> 'rb' AS DOUBLE) AS pay_rb,
    try_cast(pays ->> 'replay' AS DOUBLE) AS pay_replay,
    try_cast(pays ->> 'cherryOff' AS DOUBLE) AS cherry_off,
    try_cast(pays ->> 'cherryOn' AS DOUBLE) AS cherry_on
FROM (
    SELECT model_name, json_extract(if(json_valid(body), body, '{}'), '$.grape_contents') AS pays
    FROM model_specs
)
WHERE len(
    list_filter(
        json_type(pays, ['$.bb', '$.rb', '$.replay', '$.cherryOff', '$.cherryOn']),
        lambda kind: kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    )
) = 5
