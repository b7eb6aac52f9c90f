-- Requests to the feed per UTC month.
SELECT CAST(date_trunc('month', timezone('UTC', requested_at)) AS DATE) AS month,
    count(*) AS n_requests,
    count(*) FILTER (WHERE api_status = 'SUCCESS') AS n_success,
    count(*) FILTER (WHERE api_status IS DISTINCT FROM 'SUCCESS') AS n_failed,
    count(*) FILTER (WHERE forced_refresh) AS n_forced
FROM deliveries
GROUP BY 1
