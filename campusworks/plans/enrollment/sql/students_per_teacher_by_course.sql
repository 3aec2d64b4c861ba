SELECT course_id, course_name, CASE WHEN teacher_id IS NOT NULL THEN count(*) END AS students_per_teacher,
       row_number() OVER (ORDER BY students_per_teacher DESC NULLS LAST, course_id) AS row_no
FROM courses JOIN enrollments USING (course_id)
GROUP BY course_id, course_name, teacher_id
QUALIFY row_no <= 10
