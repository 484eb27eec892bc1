-- uses: filled_results, unit_model_spells
SELECT
    hall_id,
    CASE
        WHEN spell_no = 1 THEN 'original'
        WHEN play_date - first_date <= 6 THEN 'first_week'
        WHEN play_date - first_date <= 29 THEN 'first_month'
        ELSE 'later'
    END AS age_band,
    count(DISTINCT unit_no) AS n_units,
    count(*) AS n_results,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
FROM filled_results
JOIN (SELECT hall_id, unit_no, spell_no, first_date, last_date FROM unit_model_spells) USING (hall_id, unit_no)
WHERE play_date BETWEEN first_date AND last_date
GROUP BY 1, 2
