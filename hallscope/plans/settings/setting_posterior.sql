-- uses: setting_likelihoods
WITH rounded AS (
    SELECT result_id, setting_no, round_even(q * 100, 0) AS hundredths
    FROM results
    JOIN models USING (model_id)
    LEFT JOIN setting_likelihoods USING (result_id)
)
SELECT
    result_id,
    count(setting_no) > 0 AS scored,
    sum(if(setting_no = 1, hundredths, 0)) / 100 AS p1,
    sum(if(setting_no = 2, hundredths, 0)) / 100 AS p2,
    sum(if(setting_no = 3, hundredths, 0)) / 100 AS p3,
    sum(if(setting_no = 4, hundredths, 0)) / 100 AS p4,
    sum(if(setting_no = 5, hundredths, 0)) / 100 AS p5,
    sum(if(setting_no = 6, hundredths, 0)) / 100 AS p6,
    sum(if(setting_no >= 5, hundredths, 0)) / 100 AS five_more
FROM rounded
GROUP BY 1
