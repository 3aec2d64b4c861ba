SELECT (coalesce(event_time, arrived_at) AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS requests
FROM web_requests
WHERE NOT starts_with(url_path, '/static/')
GROUP BY ALL
