-- uses: named_results
WITH floor AS (
    SELECT *
    FROM named_results
    QUALIFY play_date = max(play_date) OVER (PARTITION BY hall_id)
),
changes AS (
    SELECT
        *,
        model_name IS DISTINCT FROM lag(model_name) OVER (PARTITION BY hall_id ORDER BY unit_no) AS begins_bank
    FROM floor
),
banks AS (
    SELECT *, count(*) FILTER (begins_bank) OVER (PARTITION BY hall_id ORDER BY unit_no) AS bank_no
    FROM changes
)
SELECT hall_id, min(unit_no) AS start_unit, max(unit_no) AS end_unit, model_name, count(*) AS n_units, play_date
FROM banks
GROUP BY hall_id, bank_no, model_name, play_date
