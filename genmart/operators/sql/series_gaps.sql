-- Calendar months missing inside each series' span in the current cube.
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
spans AS (
    SELECT vector, min(month) AS lo, max(month) AS hi FROM current_generation GROUP BY vector
),
months AS (
    SELECT vector, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM spans
)
SELECT m.vector, m.month
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM current_generation c WHERE c.vector = m.vector AND c.month = m.month)
