SELECT auth_event, request_id, coalesce(event_time, arrived_at) AS ts, student_id, session_id
FROM web_requests
WHERE auth_event IN ('register', 'login', 'logout')
