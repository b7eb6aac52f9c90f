-- Every delivery held against all that arrived before it.
WITH parsed AS (
    SELECT delivery_id, vector,
        CASE WHEN regexp_full_match(ref_date, '[0-9]{4}-(0?[1-9]|1[0-2])')
             THEN make_date(CAST(split_part(ref_date, '-', 1) AS INTEGER), CAST(split_part(ref_date, '-', 2) AS INTEGER), 1)
        END AS month
    FROM generation_raw
),
landed AS (SELECT delivery_id, max(landed_at) AS landed_at FROM generation_raw GROUP BY delivery_id),
handed AS (SELECT delivery_id, min(arrived_at) AS arrived_at FROM delivery_arrivals GROUP BY delivery_id),
arrived AS (
    SELECT delivery_id, landed_at, coalesce(arrived_at, landed_at) AS arrived_at FROM landed LEFT JOIN handed USING (delivery_id)
),
carried AS (SELECT DISTINCT delivery_id, vector, month, arrived_at FROM parsed JOIN arrived USING (delivery_id) WHERE month IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vector, month ORDER BY arrived_at, delivery_id) > 1 AS revised FROM carried)
SELECT a.delivery_id, a.landed_at, a.arrived_at,
    (SELECT count(*) FROM ranked r WHERE r.delivery_id = a.delivery_id) AS n_series_months,
    (SELECT count(*) FROM ranked r WHERE r.delivery_id = a.delivery_id AND revised) AS n_revised,
    greatest(0, coalesce((SELECT CAST(floor((epoch_us(max(b.landed_at)) - epoch_us(a.landed_at)) / 1000000) AS BIGINT) FROM arrived b
        WHERE (b.arrived_at, b.delivery_id) < (a.arrived_at, a.delivery_id)), 0)) AS lag_seconds
FROM arrived a
