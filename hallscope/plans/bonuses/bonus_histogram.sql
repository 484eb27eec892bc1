WITH taken AS (
    FROM (
        SELECT model_id, unnest(['bb', 'rb']) AS counter_name, unnest([bb, rb]) AS x
        FROM results
        WHERE game > 0
    )
    WHERE x >= 0
),
extents AS (
    SELECT
        model_id, counter_name,
        min(x) AS lo,
        max(x) AS hi,
        count(*) AS n_all,
        greatest(hi - lo, 1) / 20 AS width
    FROM taken
    GROUP BY 1, 2
),
counts AS (
    SELECT
        model_id, counter_name,
        coalesce(least(20 * (x - lo), 19 * (hi - lo)) // nullif(hi - lo, 0), 10) AS bin_no,
        count(*) AS n
    FROM taken
    JOIN extents USING (model_id, counter_name)
    GROUP BY ALL
)
SELECT
    model_id, counter_name,
    bin_no::INT AS bin_no,
    lo - if(lo = hi, 0.5e0, 0) + bin_no * width AS bin_low,
    bin_low + width AS bin_high,
    coalesce(n, 0) AS n_results,
    n_results / width / n_all AS density
FROM (SELECT *, unnest(range(20)) AS bin_no FROM extents)
LEFT JOIN counts USING (model_id, counter_name, bin_no)
