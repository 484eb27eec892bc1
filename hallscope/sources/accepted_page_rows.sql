-- The data rows of every page that is accepted.
WITH texts AS (
    SELECT
        page_id, prefecture_name, fetched_at,
        list_transform(
            [[regexp_extract(markup, '(?s)<title>(.*?)</title>', 1)]]
                || list_transform(
                    regexp_extract_all(
                        regexp_extract(markup, '(?s)id="all_data_table_wrapper"(.*?)(</div>\s*){3}', 1),
                        '(?s)<tr.*?</tr>'
                    ),
                    lambda line: regexp_extract_all(line, '(?s)<t[dh](?: [^>]*)?>(.*?)</t[dh]>', 1)
                ),
            lambda line: list_transform(
                line,
                lambda cell: regexp_replace(
                    replace(
                        replace(
                            replace(
                                replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'
                            ),
                            '&quot;',
                            '"'
                        ),
                        '&amp;',
                        '&'
                    ),
                    '^[\s\p{Z}]+|[\s\p{Z}]+$',
                    '', 'g'
                )
            )
        ) AS lines
    FROM (SELECT *, regexp_replace(html, '(?s)<script.*?</script>', '', 'g') AS markup FROM saved_pages)
),
cells AS (
    SELECT
        *,
        regexp_extract(lines[1][1], '(\d{4}/\d\d/\d\d) (.+?) データまとめ', ['day', 'hall']) AS title,
        lines[2] AS header,
        unnest(lines[4:]) AS cell,
        generate_subscripts(lines[4:], 1) AS row_no
    FROM texts
),
parsed AS (
    SELECT
        prefecture_name || '_' || title.hall || '_' || replace(title.day, '/', '-') || '.csv' AS file_name,
        row_no, page_id, fetched_at,
        cell[list_position(header, '機種名')] AS spelling,
        list_transform(
            ['台番号', 'G数', '差枚', 'BB', 'RB'],
            lambda name: CASE
                WHEN NOT list_contains(header, name) THEN 0
                ELSE try_cast(
                    regexp_extract(replace(cell[list_position(header, name)], ',', ''), '^[+-]?\d+$') AS BIGINT
                )
            END
        ) AS numbers
    FROM cells
    WHERE title.hall <> '' AND list_contains(header, '機種名')
)
SELECT
    file_name, row_no, page_id,
    coalesce(canonical_name, spelling) AS model_name,
    numbers[1] AS unit_no,
    numbers[2] AS game,
    numbers[3] AS medals,
    numbers[4] AS bb,
    numbers[5] AS rb,
    fetched_at
FROM parsed
LEFT JOIN model_aliases ON alias_name = spelling
QUALIFY min(list_count(numbers)) OVER (PARTITION BY page_id) = 5
