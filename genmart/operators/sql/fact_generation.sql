-- Fact table: every clean row with its labels swapped for the dimension keys.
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
dim_region AS (
    SELECT CAST(row_number() OVER (ORDER BY region NULLS LAST) - 1 AS BIGINT) AS region_id, region
    FROM (SELECT DISTINCT region FROM current_clean)
),
source_firsts AS (
    SELECT source, first(region ORDER BY region NULLS LAST, date NULLS LAST) AS f_region,
        first(date ORDER BY region NULLS LAST, date NULLS LAST) AS f_date
    FROM current_clean GROUP BY source
),
dim_source AS (
    SELECT CAST(row_number() OVER (ORDER BY f_region NULLS LAST, source NULLS LAST, f_date NULLS LAST) - 1 AS BIGINT) AS source_id, source
    FROM source_firsts
),
date_firsts AS (
    SELECT date, first(region ORDER BY region NULLS LAST, source NULLS LAST) AS f_region,
        first(source ORDER BY region NULLS LAST, source NULLS LAST) AS f_source
    FROM current_clean GROUP BY date
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY f_region NULLS LAST, f_source NULLS LAST, date NULLS LAST) - 1 AS BIGINT) AS date_id, date
    FROM date_firsts
),
fact_generation AS (
    SELECT d.date_id, r.region_id, s.source_id, c.generation_mwh, c.vector
    FROM current_clean c
    JOIN dim_region r ON r.region IS NOT DISTINCT FROM c.region
    JOIN dim_source s ON s.source IS NOT DISTINCT FROM c.source
    JOIN dim_date d ON d.date IS NOT DISTINCT FROM c.date
)
SELECT * FROM fact_generation
