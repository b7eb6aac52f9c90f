-- Revisions moving a series month's value by more than ten percent, in landing order.
WITH parsed AS (
    SELECT vector, delivery_id, line_no, landed_at,
        CASE WHEN isnan(value_mwh) THEN NULL ELSE value_mwh END AS v,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
lines AS (
    SELECT DISTINCT ON (delivery_id, line_no) * FROM parsed WHERE month IS NOT NULL
),
stepped AS (
    SELECT vector, month, delivery_id, v AS new_value,
        lag(v) OVER (PARTITION BY vector, month ORDER BY landed_at, delivery_id, line_no) AS prev_value
    FROM lines
)
SELECT vector, month, delivery_id, prev_value, new_value
FROM stepped
WHERE prev_value IS NOT NULL AND new_value IS NOT NULL AND prev_value <> 0
  AND abs(new_value - prev_value) > 0.1 * abs(prev_value)
