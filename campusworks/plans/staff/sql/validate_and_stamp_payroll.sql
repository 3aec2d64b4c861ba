SELECT DISTINCT write_id, employee_id, full_name, salary,
       CASE WHEN full_name IS NULL THEN 'null_name'
            WHEN salary IS NULL THEN 'null_salary'
            WHEN salary < 0 THEN 'negative_salary'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS last_date,
       CASE WHEN verdict = 'ok' THEN actor END AS last_user
FROM employee_writes
WHERE write_kind = 'put'
