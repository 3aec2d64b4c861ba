WITH writes AS (
    SELECT DISTINCT * FROM record_changes WHERE op IN ('I', 'U')
), cells AS (
    SELECT change_id, entity, column_name, cell
    FROM (SELECT change_id, entity, COLUMNS(* EXCLUDE (change_id, entity))::VARCHAR FROM writes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        student_id, teacher_id, course_id, evaluation_id, first_name, last_name, street_address, balance, record_name
    ))
)
SELECT change_id, column_name, entity,
       CASE WHEN cell IS NULL THEN 'missing'
            WHEN length(cell) > 255 THEN 'too_long'
            WHEN column_name = 'balance' AND try_cast(cell AS DECIMAL(10, 2)) IS NULL THEN 'too_large'
       END AS violation
FROM cells
WHERE violation IS NOT NULL AND list_contains(
    CASE entity WHEN 'student' THEN ['student_id', 'first_name', 'last_name', 'street_address', 'balance']
                WHEN 'teacher' THEN ['teacher_id', 'record_name']
                WHEN 'course' THEN ['course_id', 'record_name']
                WHEN 'enrollment' THEN ['student_id', 'course_id']
                WHEN 'evaluation' THEN ['evaluation_id'] END,
    column_name
)
