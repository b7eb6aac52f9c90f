-- Of rows landed at one moment the last is visible; a version begins where the visible value changes.
WITH parsed AS (
    SELECT vector, landed_at, delivery_id, line_no,
        CASE WHEN NOT isnan(value_mwh) THEN value_mwh END AS value_mwh,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
visible AS (
    SELECT DISTINCT ON (vector, month, landed_at) * FROM parsed WHERE month IS NOT NULL
    ORDER BY vector, month, landed_at, delivery_id DESC, line_no DESC
),
steps AS (
    SELECT *, row_number() OVER w = 1 OR value_mwh IS DISTINCT FROM lag(value_mwh) OVER w AS begins
    FROM visible WINDOW w AS (PARTITION BY vector, month ORDER BY landed_at)
)
SELECT vector, month, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, value_mwh, delivery_id
FROM steps WHERE begins WINDOW w AS (PARTITION BY vector, month ORDER BY landed_at)
