-- Each reported all-types total beside the sum of the individual types.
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
)
SELECT geo, producer_class, month,
    sum(value_mwh) FILTER (WHERE source = 'Total all types of electricity generation') AS reported_total,
    coalesce(sum(value_mwh) FILTER (WHERE source IS NOT NULL AND NOT starts_with(source, 'Total')), 0.0) AS sum_of_types,
    count(value_mwh) FILTER (WHERE source IS NOT NULL AND NOT starts_with(source, 'Total')) AS n_types,
    sum(value_mwh) FILTER (WHERE source = 'Total all types of electricity generation')
      - coalesce(sum(value_mwh) FILTER (WHERE source IS NOT NULL AND NOT starts_with(source, 'Total')), 0.0) AS difference
FROM current_generation
WHERE geo IS NOT NULL AND producer_class IS NOT NULL
GROUP BY geo, producer_class, month
HAVING count(*) FILTER (WHERE source = 'Total all types of electricity generation') > 0
