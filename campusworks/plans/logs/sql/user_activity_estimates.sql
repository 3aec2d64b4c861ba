-- The exact counts, which the estimate equals unless two of a user's paths share a 64-bit hash.
WITH log AS (
    SELECT request_id, url_path, endpoint, elapsed_us // 1000 AS latency_ms,
           coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id,
           coalesce(event_time, arrived_at) AS ts, (ts AT TIME ZONE 'UTC')::DATE AS log_date
    FROM web_requests
    WHERE NOT starts_with(url_path, '/static/')
)
SELECT user_id, count(*) AS requests, count(DISTINCT url_path) AS distinct_paths
FROM log
WHERE user_id <> 'anonimo'
GROUP BY ALL
