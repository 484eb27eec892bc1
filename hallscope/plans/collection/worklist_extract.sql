-- uses: named_results, hall_lookup
SELECT
    result_id, hall_id, hall_name, model_name, unit_no, play_date, game, bb, rb, medals,
    row_number() OVER (PARTITION BY hall_id ORDER BY play_date DESC, unit_no) AS row_pos
FROM named_results
SEMI JOIN hall_lookup USING (hall_id)
WHERE contains(model_name, 'ポポラン') AND play_date BETWEEN '2025-09-30' AND '2026-03-24'
