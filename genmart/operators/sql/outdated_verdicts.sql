-- Each review beside every delivered row of its series month: the newest at the review, and the newest of all.
WITH parsed AS (
    SELECT vector, landed_at, (landed_at, delivery_id, line_no) AS place,
        CASE WHEN NOT isnan(value_mwh) THEN value_mwh END AS value_mwh,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
judged AS (
    SELECT review_id, vector, verdict, reviewed_value, reviewed_at,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM anomaly_reviews WHERE verdict IS NOT NULL
),
compared AS (
    SELECT j.review_id, j.vector AS vector, j.month, j.verdict, j.reviewed_value,
        (SELECT value_mwh FROM parsed p WHERE p.vector = j.vector AND p.month = j.month AND p.landed_at <= j.reviewed_at
         ORDER BY place DESC LIMIT 1) AS value_then,
        (SELECT value_mwh FROM parsed p WHERE p.vector = j.vector AND p.month = j.month ORDER BY place DESC LIMIT 1) AS value_now
    FROM judged j WHERE j.month IS NOT NULL
)
SELECT * FROM compared WHERE value_now IS DISTINCT FROM reviewed_value
