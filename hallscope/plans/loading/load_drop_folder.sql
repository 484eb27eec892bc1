-- uses: load_candidates
SELECT hall_id, unit_no, play_date, model_name, game, bb, rb, medals
FROM load_candidates
WHERE added
