-- uses: model_constants
WITH settings AS (
    SELECT
        model_name, setting_no,
        json_extract(if(json_valid(body), body, '{}'), '$."' || setting_no || '"') AS figures
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS setting_no FROM model_specs)
),
parsed AS (
    SELECT
        *,
        list_transform(
            list_transform(
                json_extract_string(
                    figures,
                    [
                        'BB_RATE', 'RB_RATE', 'TOTAL_RATE', 'GRAPE_RATE', 'ALONE_BB_RATE', 'ALONE_RB_RATE',
                        'CHERRY_BB_RATE', 'CHERRY_RB_RATE'
                    ]
                ),
                lambda text: try_cast(regexp_extract(text, '^1/(\d+(\.\d+)?)$', 1) AS DOUBLE)
            ),
            lambda x: if(x > 1, x, NULL)
        ) AS odds
    FROM settings
    WHERE json_type(figures) = 'OBJECT'
)
SELECT
    model_name, setting_no,
    odds[1] AS bb_odds,
    odds[2] AS rb_odds,
    odds[3] AS total_odds,
    odds[4] AS grape_odds,
    odds[5] AS alone_bb_odds,
    odds[6] AS alone_rb_odds,
    odds[7] AS cherry_bb_odds,
    odds[8] AS cherry_rb_odds,
    try_cast(regexp_extract(figures ->> 'MACHINE_RATE', '^(\d+(\.\d+)?)%$', 1) AS DOUBLE) AS payout_pct,
    list_count(odds[2:4]) = 3 AS usable,
    pay_bb, pay_rb, pay_replay, cherry_off, cherry_on
FROM parsed
LEFT JOIN model_constants USING (model_name)
