-- Raw rows without the embedded national, type and producer-class totals.
SELECT ref_date AS date, geo AS region, generation_type AS source, value_mwh AS generation_mwh, vector
FROM generation_raw
WHERE geo IS DISTINCT FROM 'Canada'
  AND NOT coalesce(starts_with(generation_type, 'Total'), false)
  AND producer_class = 'Total all classes of electricity producer'
