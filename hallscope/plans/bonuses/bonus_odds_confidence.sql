WITH months AS (
    SELECT
        hall_id, unit_no, model_id,
        strftime(play_date, '%Y-%m') AS month,
        sum(game)::BIGINT AS spins,
        sum(bb + rb)::BIGINT AS hits
    FROM results
    WHERE game > 0 AND bb >= 0 AND rb >= 0 AND bb + rb <= game
    GROUP BY ALL
)
SELECT
    *,
    hits / spins AS prob,
    sqrt(prob * (1 - prob) / spins) AS std_error,
    prob - 1.6448536269514722e0 * std_error AS low_prob,
    prob + 1.6448536269514722e0 * std_error AS high_prob,
    if(high_prob > 0, 1 / high_prob, NULL) AS best_odds,
    if(low_prob > 0, 1 / low_prob, NULL) AS worst_odds
FROM months
