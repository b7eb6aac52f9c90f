-- Series months reviewed with disagreeing verdicts, and the verdict that stands.
WITH reviews AS (
    SELECT *, CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM (SELECT *, REF_DATE AS ref_date FROM anomaly_reviews)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY VECTOR, month ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM reviews
    WHERE month IS NOT NULL
)
SELECT VECTOR AS vector, month, count(*) AS n_reviews,
    list_sort(list(DISTINCT verdict) FILTER (WHERE verdict IS NOT NULL)) AS verdicts,
    max(verdict) FILTER (WHERE rn = 1) AS latest_verdict
FROM ranked
GROUP BY VECTOR, month
HAVING count(DISTINCT verdict) >= 2
