WITH entries AS (
    SELECT *, if(prefecture_name <> '', 'exact', 'fragment') AS match_kind
    FROM hall_worklist
)
SELECT
    entry_id, match_kind,
    count(hall_id) AS n_matches,
    min(hall_id) AS hall_id,
    coalesce(arg_min(hall.hall_name, hall_id), entries.hall_name) AS resolved_name
FROM entries
LEFT JOIN (
    FROM halls
    LEFT JOIN prefectures USING (prefecture_id)
) AS hall ON CASE
    WHEN match_kind = 'exact'
        THEN hall.prefecture_name = entries.prefecture_name AND hall.hall_name = entries.hall_name
    ELSE contains(
        translate(hall.hall_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(entries.hall_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )
END
GROUP BY entry_id, match_kind, entries.hall_name
