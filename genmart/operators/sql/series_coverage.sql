-- Per series of the current cube: span, months, months with a value, and whether it ended.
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
ended AS (
    SELECT vector, bool_or(coalesce(terminated = 't', false)) AS terminated FROM generation_raw GROUP BY vector
)
SELECT c.vector, min(c.month) AS first_month, max(c.month) AS last_month,
    count(*) AS n_months, count(c.value_mwh) AS n_with_value,
    coalesce(any_value(e.terminated), false) AS terminated
FROM current_generation c
LEFT JOIN ended e ON e.vector = c.vector
GROUP BY c.vector
