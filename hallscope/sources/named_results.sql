-- The results whose hall and model exist.
SELECT results.*, hall_name, prefecture_id, model_name
FROM results
JOIN halls USING (hall_id)
JOIN models USING (model_id)
