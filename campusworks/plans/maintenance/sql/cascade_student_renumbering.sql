WITH first_of_student AS (
    SELECT * FROM service_calls
    WHERE service = 'renumber'
      AND student_id IN (SELECT student_id FROM students)
      AND other_student_id NOT IN (SELECT student_id FROM students)
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY called_at, call_id) = 1
), granted AS (
    SELECT student_id, other_student_id FROM first_of_student
    QUALIFY row_number() OVER (PARTITION BY other_student_id ORDER BY called_at, call_id) = 1
)
SELECT enrollment_id, e.student_id AS old_student_id, coalesce(other_student_id, e.student_id) AS student_id,
       course_id, grade
FROM enrollments e LEFT JOIN granted USING (student_id)
