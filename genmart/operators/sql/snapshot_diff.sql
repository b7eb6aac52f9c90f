-- Series months added or revised between the cube known at 2024-01-01 and at 2026-01-01 (UTC).
WITH parsed AS (
    SELECT vector, delivery_id, line_no, landed_at,
        CASE WHEN isnan(value_mwh) THEN NULL ELSE value_mwh END AS v,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
at_t1 AS (
    SELECT vector, month, v, row_number() OVER (
        PARTITION BY vector, month ORDER BY landed_at DESC, delivery_id DESC, line_no DESC) AS rn
    FROM parsed
    WHERE month IS NOT NULL AND landed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
at_t2 AS (
    SELECT vector, month, v, row_number() OVER (
        PARTITION BY vector, month ORDER BY landed_at DESC, delivery_id DESC, line_no DESC) AS rn
    FROM parsed
    WHERE month IS NOT NULL AND landed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT n.vector, n.month,
    CASE WHEN o.vector IS NULL THEN 'added' ELSE 'changed' END AS kind,
    o.v AS old_value, n.v AS new_value
FROM (SELECT * FROM at_t2 WHERE rn = 1) n
LEFT JOIN (SELECT * FROM at_t1 WHERE rn = 1) o ON o.vector = n.vector AND o.month = n.month
WHERE o.vector IS NULL OR o.v IS DISTINCT FROM n.v
