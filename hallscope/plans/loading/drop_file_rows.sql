WITH files AS (
    SELECT
        file_id,
        list_transform(
            list_filter(
                string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
            ),
            lambda line: list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
                lambda field: if(
                    field[1] = '"', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field
                )
            )
        ) AS lines
    FROM drop_files
    WHERE ends_with(file_name, '.csv')
),
records AS (
    SELECT
        file_id, row_no,
        nullif(fields[list_position(header, 'model_name')], '') AS model_name,
        list_transform(
            ['unit_no', 'game', 'medals', 'BB', 'RB'],
            lambda name: CASE
                WHEN NOT list_contains(header, name) THEN 0
                ELSE try_cast(
                    regexp_extract(
                        regexp_replace(fields[list_position(header, name)], '[,+円\s\v\x85\p{Z}]', '', 'g'),
                        '^-?\d+$'
                    ) AS BIGINT
                )
            END
        ) AS numbers
    FROM (
        SELECT
            file_id,
            lines[1] AS header,
            unnest(lines[2:]) AS fields,
            generate_subscripts(lines[2:], 1) AS row_no
        FROM files
    )
),
judged AS (
    SELECT
        *,
        min(row_no) FILTER (
            model_name IS NULL OR list_count(numbers) < 5
        ) OVER (PARTITION BY file_id) AS first_bad
    FROM records
)
SELECT
    file_id, row_no, model_name,
    numbers[1] AS unit_no,
    numbers[2] AS game,
    numbers[3] AS medals,
    numbers[4] AS bb,
    numbers[5] AS rb,
    CASE WHEN row_no = first_bad THEN 'bad' WHEN row_no > first_bad THEN 'skipped' ELSE 'ok' END AS status
FROM judged
