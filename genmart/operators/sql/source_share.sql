-- Each source's share of the slice's latest-year mix.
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
),
flat AS (
    SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, region, source, generation_mwh
    FROM current_clean
),
slice AS (
    SELECT * FROM flat
    WHERE region = 'Ontario'
      AND source IN ('Hydraulic turbine', 'Wind turbine', 'Solar photovoltaic')
      AND year BETWEEN 2015 AND 2024
),
mix AS (
    SELECT source, sum(generation_mwh) AS generation_mwh
    FROM slice
    WHERE year = (SELECT max(year) FROM slice)
    GROUP BY source
)
SELECT source, generation_mwh,
    CASE WHEN generation_mwh >= 0 AND (SELECT sum(generation_mwh) FILTER (WHERE generation_mwh >= 0) FROM mix) > 0
         THEN generation_mwh / (SELECT sum(generation_mwh) FILTER (WHERE generation_mwh >= 0) FROM mix) END AS share
FROM mix
