-- Per reference month: series first published more than 60 days after the month ended.
WITH parsed AS (
    SELECT vector, landed_at,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
firsts AS (
    SELECT vector, month, min(landed_at) AS first_landed,
        epoch_us(min(landed_at)) - epoch_us(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS lag_us
    FROM parsed
    WHERE month IS NOT NULL
    GROUP BY vector, month
)
SELECT month, count(DISTINCT vector) AS n_series,
    count(*) FILTER (WHERE lag_us > 60 * 86400000000) AS n_late,
    max(CAST(floor(lag_us / 86400000000.0) AS BIGINT)) AS max_lag_days
FROM firsts
GROUP BY month
