WITH writes AS (
    SELECT *, dense_rank() OVER (ORDER BY written_at, write_id) AS turn
    FROM employee_writes WHERE write_kind IN ('put', 'patch')
), since_last_put AS (
    SELECT * FROM writes QUALIFY turn >= max(turn) FILTER (write_kind = 'put') OVER (PARTITION BY employee_id)
), employees AS (
    SELECT employee_id, arg_max(full_name, turn) AS full_name, arg_max(age, turn) AS age,
           arg_max(department, turn) AS department, arg_max(salary, turn) AS salary
    FROM since_last_put GROUP BY ALL
)
SELECT search_name, employee_id, full_name, age, department
FROM (
    SELECT 'words' AS search_name, * FROM employees
    WHERE list_has_any(regexp_extract_all(lower(department), '[\p{L}\p{N}]+'), ['becas', 'alumno'])
    UNION ALL SELECT 'exact', * FROM employees WHERE age = 32
    UNION ALL SELECT 'range', * FROM employees WHERE age BETWEEN 28 AND 35
    UNION ALL SELECT 'wildcard', * FROM employees WHERE regexp_matches(full_name, '(^|[^\p{L}\p{N}])[Ll]')
    UNION ALL SELECT 'combined', * FROM employees WHERE age > 30 AND department IS DISTINCT FROM 'Secretaría'
)
