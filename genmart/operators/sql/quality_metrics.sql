-- The eight gate metrics of the current clean table, with pass flags.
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
SELECT gate, metric, CAST(value AS BIGINT) AS value, passed
FROM (
    SELECT 1 AS k, 'nulls' AS gate, 'null_date' AS metric, count(*) FILTER (WHERE date IS NULL) AS value
    FROM current_clean
    UNION ALL SELECT 2, 'nulls', 'null_region', count(*) FILTER (WHERE region IS NULL) FROM current_clean
    UNION ALL SELECT 3, 'nulls', 'null_source', count(*) FILTER (WHERE source IS NULL) FROM current_clean
    UNION ALL SELECT 4, 'nulls', 'null_generation_mwh',
        count(*) FILTER (WHERE generation_mwh IS NULL OR isnan(generation_mwh)) FROM current_clean
    UNION ALL SELECT 5, 'duplicates', 'surplus_rows',
        (SELECT count(*) FROM current_clean)
        - (SELECT count(*) FROM (SELECT DISTINCT region, source, date FROM current_clean))
    UNION ALL SELECT 6, 'future_dates', 'rows_after_cutoff',
        count(*) FILTER (WHERE date > DATE '2027-03-01') FROM current_clean
    UNION ALL SELECT 7, 'negatives', 'rows_below_zero', count(*) FILTER (WHERE generation_mwh < 0) FROM current_clean
    UNION ALL SELECT 8, 'negatives', 'rows_below_threshold',
        count(*) FILTER (WHERE generation_mwh < -150000) FROM current_clean
) AS m
CROSS JOIN LATERAL (SELECT metric = 'rows_below_zero' OR value = 0 AS passed)
