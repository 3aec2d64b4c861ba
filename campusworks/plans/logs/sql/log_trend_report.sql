WITH log AS (
    SELECT request_id, url_path, endpoint, elapsed_us // 1000 AS latency_ms,
           coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id,
           coalesce(event_time, arrived_at) AS ts, (ts AT TIME ZONE 'UTC')::DATE AS log_date
    FROM web_requests
    WHERE NOT starts_with(url_path, '/static/')
)
SELECT 'top_endpoints' AS panel, endpoint AS label,
       row_number() OVER (ORDER BY count(*) DESC, endpoint) AS row_no,
       count(*) AS requests, avg(latency_ms) AS mean_latency_ms
FROM log WHERE endpoint IS NOT NULL GROUP BY endpoint QUALIFY row_no <= 10
UNION ALL
SELECT 'endpoint_latency', endpoint, row_number() OVER (ORDER BY avg(latency_ms) NULLS LAST, endpoint),
       count(*), avg(latency_ms)
FROM log WHERE endpoint IS NOT NULL GROUP BY endpoint
UNION ALL
SELECT 'daily_requests', log_date::VARCHAR, row_number() OVER (ORDER BY log_date), count(*), avg(latency_ms)
FROM log GROUP BY log_date
