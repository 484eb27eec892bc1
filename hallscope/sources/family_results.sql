-- uses: filled_results
-- What reports are made from: the model family's results in known halls.
SELECT filled_results.*, model_name
FROM filled_results
JOIN halls USING (hall_id)
JOIN models USING (model_id)
WHERE contains(model_name, 'ポポラン')
