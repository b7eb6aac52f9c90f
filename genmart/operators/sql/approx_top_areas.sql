-- The twenty area labels with the most raw rows (repeats included), largest first,
-- label order breaking ties. The Spark job counts exactly, so the counts are equal.
SELECT geo, count(*) AS approx_rows
FROM generation_raw
WHERE geo IS NOT NULL
GROUP BY geo
ORDER BY approx_rows DESC, geo
LIMIT 20
