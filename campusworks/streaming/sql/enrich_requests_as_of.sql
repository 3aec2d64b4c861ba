WITH changes AS (
    SELECT DISTINCT student_id, stamp, change_id, op, first_name, last_name, street_address, balance
    FROM record_changes
    WHERE entity = 'student' AND student_id IS NOT NULL
      AND (op = 'D' OR op IN ('I', 'U') AND abs(balance) < 100000000
           AND length(first_name) <= 255 AND length(last_name) <= 255 AND length(street_address) <= 255)
    UNION ALL
    SELECT student_id, TIMESTAMPTZ '-infinity', 0, 'I', first_name, last_name, street_address, balance FROM students
), effective AS (
    SELECT *
    FROM changes
    WINDOW in_turn AS (PARTITION BY student_id ORDER BY stamp, change_id)
    QUALIFY (op = 'I') <> coalesce(lag(nullif(op, 'U') IGNORE NULLS) OVER in_turn = 'I', false)
), versions AS (
    SELECT student_id::VARCHAR AS user_id, stamp, op <> 'D' AS present,
           first_name || ' ' || last_name AS full_name, street_address, balance
    FROM effective
    QUALIFY row_number() OVER (PARTITION BY student_id, stamp ORDER BY change_id DESC) = 1
), requests AS (
    SELECT request_id, coalesce(event_time, arrived_at) AS ts,
           coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id
    FROM web_requests
    WHERE NOT starts_with(url_path, '/static/')
)
SELECT request_id, ts, requests.user_id,
       CASE WHEN present THEN full_name END AS user_name,
       CASE WHEN present THEN street_address END AS user_address,
       CASE WHEN present THEN balance END AS user_balance,
       CASE WHEN present IS NOT TRUE AND requests.user_id <> 'anonimo' THEN 'Usuario no encontrado' END AS user_error
FROM requests ASOF LEFT JOIN versions ON requests.user_id = versions.user_id AND ts >= stamp
