-- The first five rows of the current cube's clean table in region, source, date
-- order (nulls last), numbered from 0; vector and value break ties.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vector, month ORDER BY landed_at DESC, delivery_id DESC, line_no DESC) AS rn
    FROM parsed
    WHERE month IS NOT NULL
),
current_clean AS (
    SELECT month AS date, geo AS region, generation_type AS source,
        CASE WHEN isnan(value_mwh) THEN NULL ELSE value_mwh END AS generation_mwh,
        vector
    FROM ranked
    WHERE rn = 1
      AND geo IS DISTINCT FROM 'Canada'
      AND NOT coalesce(starts_with(generation_type, 'Total'), false)
      AND producer_class = 'Total all classes of electricity producer'
      AND value_mwh IS NOT NULL AND NOT isnan(value_mwh)
),
numbered AS (
    SELECT
        row_number() OVER (
            ORDER BY region NULLS LAST, source NULLS LAST, date NULLS LAST,
                     vector NULLS LAST, generation_mwh NULLS LAST) - 1 AS position,
        date, region, source, generation_mwh, vector
    FROM current_clean
)
SELECT * FROM numbered WHERE position < 5
