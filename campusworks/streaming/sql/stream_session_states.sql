WITH events AS (
    SELECT *, coalesce(event_time, arrived_at) AS ts
    FROM web_requests
    WHERE auth_event IN ('login', 'logout') AND student_id IS NOT NULL AND session_id IS NOT NULL
      AND ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), sessions AS (
    SELECT student_id, session_id, max(ts) FILTER (auth_event = 'login') AS last_login,
           CASE WHEN last(auth_event ORDER BY ts, request_id) = 'logout' THEN 'closed'
                WHEN last_login <= TIMESTAMPTZ '2024-12-31 00:00:00+00' THEN 'expired'
                ELSE 'open' END AS session_state
    FROM events
    GROUP BY student_id, session_id
)
SELECT *, count(*) FILTER (session_state = 'open') OVER (PARTITION BY student_id) AS open_sessions
FROM sessions
WHERE last_login IS NOT NULL
