WITH log AS (
    SELECT request_id, url_path, endpoint, elapsed_us // 1000 AS latency_ms,
           coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id,
           coalesce(event_time, arrived_at) AS ts, (ts AT TIME ZONE 'UTC')::DATE AS log_date
    FROM web_requests
    WHERE NOT starts_with(url_path, '/static/')
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, request_id DESC) AS row_no,
       request_id, ts, url_path, endpoint, latency_ms
FROM log
QUALIFY row_no <= 10
