WITH log AS (
    SELECT *, coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id
    FROM web_requests WHERE NOT starts_with(url_path, '/static/')
)
SELECT request_id, coalesce(event_time, arrived_at) AS ts, user_id,
       coalesce(session_id, header_session, 'request-' || request_id) AS session_id,
       url_path, http_method, endpoint, coalesce(nullif(query_string, ''), json_body) AS params,
       elapsed_us // 1000 AS latency_ms, status_code, client_ip, user_agent,
       first_name || ' ' || last_name AS user_name, street_address AS user_address, balance AS user_balance,
       CASE WHEN s.student_id IS NULL AND user_id <> 'anonimo' THEN 'Usuario no encontrado' END AS user_error
FROM log LEFT JOIN students s ON user_id = s.student_id::VARCHAR
