-- Share of non-combustible types per region and year.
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
types AS (
    SELECT DISTINCT t.member_name AS source
    FROM cube_members t
    JOIN cube_members p ON p.dimension = t.dimension AND p.member_id = t.parent_member_id
    WHERE t.dimension = 'Type of electricity generation' AND p.member_name = 'Total non-combustible generation'
),
yearly AS (
    SELECT c.region, CAST(year(c.date) AS INTEGER) AS year, sum(c.generation_mwh) AS total_mwh,
        coalesce(sum(c.generation_mwh) FILTER (WHERE t.source IS NOT NULL), 0.0) AS non_combustible_mwh
    FROM current_clean c
    LEFT JOIN types t ON t.source = c.source
    WHERE c.region IS NOT NULL AND c.date IS NOT NULL
    GROUP BY c.region, year(c.date)
)
SELECT region, year, total_mwh, non_combustible_mwh,
    CASE WHEN total_mwh > 0 THEN non_combustible_mwh / total_mwh END AS share
FROM yearly
