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
SELECT department, count(*) AS employee_count, row_number() OVER (ORDER BY count(*) DESC, department) AS row_no
FROM employees
WHERE department IS NOT NULL
GROUP BY department
QUALIFY row_no <= 10
