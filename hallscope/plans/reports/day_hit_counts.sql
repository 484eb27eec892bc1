-- uses: rate_report, unit_hit_counts
SELECT
    hall_id, day_label,
    count(*) AS n_units,
    count(*) FILTER (medal_rate >= 1.05 OR game = 0 AND medals > 0) AS hit_units
FROM rate_report
WHERE sheet = 'UNIT_RATE' AND row_label <> 'total'
GROUP BY 1, 2
UNION ALL
SELECT hall_id, 'count_1.05+', count(*), count(*) FILTER (hit_days >= 2)
FROM unit_hit_counts
WHERE unit_label <> 'total'
GROUP BY 1
