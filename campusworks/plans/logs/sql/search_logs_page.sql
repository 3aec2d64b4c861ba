WITH log AS (
    SELECT request_id, url_path, endpoint, elapsed_us // 1000 AS latency_ms,
           coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id,
           coalesce(event_time, arrived_at) AS ts, (ts AT TIME ZONE 'UTC')::DATE AS log_date
    FROM web_requests
    WHERE NOT starts_with(url_path, '/static/')
)
SELECT row_number() OVER (ORDER BY ts DESC, request_id DESC) AS row_no,
       request_id, ts, url_path, endpoint, latency_ms,
       count(*) OVER () AS total_rows, (count(*) OVER () + 9) // 10 AS page_count
FROM log
WHERE user_id = 'anonimo' AND contains(url_path, 'os') AND log_date BETWEEN '2024-10-05' AND '2024-12-30'
QUALIFY row_no <= 10
