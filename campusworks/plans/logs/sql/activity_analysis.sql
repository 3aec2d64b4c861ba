WITH log AS (
    SELECT request_id, url_path, endpoint, elapsed_us // 1000 AS latency_ms,
           coalesce(student_id::VARCHAR, header_user, 'anonimo') AS user_id,
           coalesce(event_time, arrived_at) AS ts, (ts AT TIME ZONE 'UTC')::DATE AS log_date
    FROM web_requests
    WHERE NOT starts_with(url_path, '/static/')
), period AS (
    SELECT * FROM log WHERE log_date BETWEEN '2024-12-01' AND '2024-12-31'
), calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date FROM period
)
SELECT 'paths' AS panel, url_path AS label, row_number() OVER (ORDER BY count(*) DESC, url_path) AS row_no,
       count(*) AS requests, avg(latency_ms) AS mean_latency_ms, NULL AS distinct_paths
FROM period GROUP BY url_path QUALIFY row_no <= 10
UNION ALL
SELECT 'users', user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS row_no,
       count(*), NULL, count(DISTINCT url_path)
FROM period WHERE user_id <> 'anonimo' GROUP BY user_id QUALIFY row_no <= 10
UNION ALL
SELECT 'days', log_date::VARCHAR, row_number() OVER (ORDER BY log_date), count(request_id), NULL, NULL
FROM calendar LEFT JOIN period USING (log_date) GROUP BY log_date
