-- The clean table of all raw rows numbered from 0 in region, source, date order
-- (nulls last); vector and value break ties, as in the Spark job.
WITH clean AS (
    SELECT
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS date,
        geo AS region,
        generation_type AS source,
        value_mwh AS generation_mwh,
        vector
    FROM generation_raw
    WHERE geo IS DISTINCT FROM 'Canada'
      AND NOT coalesce(starts_with(generation_type, 'Total'), false)
      AND producer_class = 'Total all classes of electricity producer'
      AND value_mwh IS NOT NULL AND NOT isnan(value_mwh)
)
SELECT
    row_number() OVER (
        ORDER BY region NULLS LAST, source NULLS LAST, date NULLS LAST,
                 vector NULLS LAST, generation_mwh NULLS LAST) - 1 AS position,
    date, region, source, generation_mwh, vector
FROM clean
