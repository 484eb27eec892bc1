-- All results, null counters counting 0.
SELECT
    * REPLACE (
        coalesce(game, 0) AS game, coalesce(bb, 0) AS bb, coalesce(rb, 0) AS rb, coalesce(medals, 0) AS medals
    )
FROM results
