-- Re-deliveries per age in months after the reference month, and how many change the value.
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
    SELECT *,
        row_number() OVER w AS pos,
        lag(v) OVER w AS prev_v
    FROM lines
    WINDOW w AS (PARTITION BY vector, month ORDER BY landed_at, delivery_id, line_no)
)
SELECT CAST((year(timezone('UTC', landed_at)) * 12 + month(timezone('UTC', landed_at))) - (year(month) * 12 + month(month)) AS INTEGER) AS age_months,
    count(*) AS n_revisions,
    count(*) FILTER (WHERE v IS DISTINCT FROM prev_v) AS n_changed
FROM stepped
WHERE pos > 1
GROUP BY age_months
