-- Yearly generation per area and type split into utility and industrial producers.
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
yearly AS (
    SELECT geo AS region, source, CAST(year(month) AS INTEGER) AS year,
        sum(value_mwh) FILTER (WHERE producer_class = 'Utility producers') AS utility_mwh,
        sum(value_mwh) FILTER (WHERE producer_class = 'Industrial producers') AS industrial_mwh,
        sum(value_mwh) FILTER (WHERE producer_class = 'Total all classes of electricity producer') AS all_classes_mwh
    FROM current_generation
    WHERE geo IS NOT NULL AND geo <> 'Canada' AND source IS NOT NULL AND NOT starts_with(source, 'Total')
    GROUP BY geo, source, year(month)
)
SELECT *, all_classes_mwh - (coalesce(utility_mwh, 0.0) + coalesce(industrial_mwh, 0.0)) AS difference
FROM yearly
