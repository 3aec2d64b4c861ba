(
    SELECT 'most_students' AS question, teacher_id, teacher_name, count(DISTINCT student_id) AS amount
    FROM teachers JOIN courses USING (teacher_id) JOIN enrollments USING (course_id)
    GROUP BY ALL ORDER BY amount DESC, teacher_id LIMIT 1
) UNION ALL (
    SELECT 'most_courses', teacher_id, teacher_name, count(*) AS amount
    FROM teachers JOIN courses USING (teacher_id)
    GROUP BY ALL ORDER BY amount DESC, teacher_id LIMIT 1
)
