-- uses: family_results, unit_areas
SELECT
    hall_id,
    coalesce(area, 'total') AS area_label,
    coalesce(strftime(play_date, '%Y-%m'), 'total') AS month_label,
    sum(game)::BIGINT AS game,
    sum(medals)::BIGINT AS medals,
    round_even(sum(medals + 3 * game) / nullif(sum(3 * game), 0) * 1000, 0) / 1000 AS medal_rate
FROM family_results
JOIN unit_areas USING (hall_id, unit_no)
GROUP BY hall_id, CUBE (area, strftime(play_date, '%Y-%m'))
