-- Rows after the totals are removed, those dropped for a missing measure, and those kept.
WITH kept AS (
    SELECT value_mwh FROM generation_raw
    WHERE geo IS DISTINCT FROM 'Canada'
      AND NOT coalesce(starts_with(generation_type, 'Total'), false)
      AND producer_class = 'Total all classes of electricity producer'
)
SELECT count(*) AS rows_in,
    count(*) FILTER (WHERE value_mwh IS NULL OR isnan(value_mwh)) AS rows_dropped,
    count(*) FILTER (WHERE NOT (value_mwh IS NULL OR isnan(value_mwh))) AS rows_out
FROM kept
