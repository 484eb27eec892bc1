-- uses: filled_results
WITH cells AS (
    SELECT
        hall_id,
        coalesce(model_name, 'total') AS model_label,
        coalesce('day_' || day(play_date), 'all_days') AS heading,
        round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
    FROM filled_results
    JOIN halls USING (hall_id)
    JOIN models USING (model_id)
    GROUP BY hall_id, CUBE (model_name, day(play_date))
)
PIVOT cells
    ON heading IN (
        'day_1', 'day_2', 'day_3', 'day_4', 'day_5', 'day_6', 'day_7', 'day_8', 'day_9', 'day_10', 'day_11',
        'day_12', 'day_13', 'day_14', 'day_15', 'day_16', 'day_17', 'day_18', 'day_19', 'day_20', 'day_21',
        'day_22', 'day_23', 'day_24', 'day_25', 'day_26', 'day_27', 'day_28', 'day_29', 'day_30', 'day_31',
        'all_days'
    ) USING max(medal_rate)
