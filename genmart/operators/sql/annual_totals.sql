-- Yearly generation per region and source, with the months reported.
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
current_generation AS (
    SELECT vector, month, geo, producer_class, generation_type AS source,
        CASE WHEN isnan(value_mwh) THEN NULL ELSE value_mwh END AS value_mwh,
        status, delivery_id, landed_at
    FROM ranked
    WHERE rn = 1
),
current_clean AS (
    SELECT month AS date, geo AS region, source, value_mwh AS generation_mwh, vector
    FROM current_generation
    WHERE geo IS DISTINCT FROM 'Canada'
      AND NOT coalesce(starts_with(source, 'Total'), false)
      AND producer_class = 'Total all classes of electricity producer'
      AND value_mwh IS NOT NULL
)
SELECT region, source, CAST(year(date) AS INTEGER) AS year, sum(generation_mwh) AS generation_mwh, count(DISTINCT date) AS n_months
FROM current_clean
WHERE region IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
GROUP BY region, source, year(date)
