SELECT student_id, first_name, last_name
FROM students
WHERE student_id IN (
    SELECT student_id
    FROM enrollments JOIN courses USING (course_id)
    WHERE teacher_id IS NOT NULL
    GROUP BY student_id, teacher_id
    HAVING count(DISTINCT course_id) > 1
)
