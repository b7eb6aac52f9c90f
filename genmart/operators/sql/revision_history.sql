-- Per series and month: deliveries, and the move from the first to the latest release.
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
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY vector, month ORDER BY landed_at, delivery_id, line_no) AS r_first,
        row_number() OVER (PARTITION BY vector, month ORDER BY landed_at DESC, delivery_id DESC, line_no DESC) AS r_last
    FROM lines
)
SELECT vector, month,
    count(DISTINCT delivery_id) AS n_deliveries,
    max(v) FILTER (WHERE r_first = 1) AS first_value,
    max(v) FILTER (WHERE r_last = 1) AS latest_value,
    count(DISTINCT v) AS n_values,
    max(landed_at) FILTER (WHERE r_first = 1) AS first_landed,
    max(landed_at) FILTER (WHERE r_last = 1) AS latest_landed,
    (max(v) FILTER (WHERE r_first = 1)) IS DISTINCT FROM (max(v) FILTER (WHERE r_last = 1)) AS revised
FROM ranked
GROUP BY vector, month
