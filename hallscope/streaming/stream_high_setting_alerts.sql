-- uses: named_results, setting_posterior
SELECT result_id, hall_id, hall_name, model_name, unit_no, play_date, game, medals, five_more
FROM named_results
JOIN setting_posterior USING (result_id)
WHERE round(five_more * 100) >= 80
