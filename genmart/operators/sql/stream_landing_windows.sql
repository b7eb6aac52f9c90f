-- Rows, deliveries and series landed per UTC day.
SELECT date_trunc('day', timezone('UTC', landed_at)) AS window_start,
    count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries, count(DISTINCT vector) AS n_series
FROM generation_raw
GROUP BY 1
