-- Per delivery request: rows, distinct lines, series and months that landed.
WITH landed AS (
    SELECT delivery_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
        count(DISTINCT vector) AS n_series,
        min(CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END) AS month_min,
        max(CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END) AS month_max
    FROM generation_raw
    GROUP BY delivery_id
)
SELECT d.delivery_id, d.state, d.api_status, d.row_count,
    coalesce(l.n_rows, 0) AS n_rows, coalesce(l.n_lines, 0) AS n_lines, coalesce(l.n_series, 0) AS n_series,
    l.month_min, l.month_max,
    d.row_count = coalesce(l.n_lines, 0) AS count_matches
FROM deliveries d
LEFT JOIN landed l ON l.delivery_id = d.delivery_id
