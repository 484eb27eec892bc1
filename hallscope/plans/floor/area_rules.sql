-- uses: floor_plan_rules
SELECT
    *,
    (
        SELECT count(*)
        FROM floor_plan_rules AS earlier
        WHERE own.valid
            AND earlier.valid
            AND earlier.file_name = own.file_name
            AND earlier.rule_pos < own.rule_pos
            AND earlier.start_unit <= own.end_unit
            AND own.start_unit <= earlier.end_unit
    ) AS n_earlier_overlaps
FROM floor_plan_rules AS own
