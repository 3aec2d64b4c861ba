WITH sizes AS (
    SELECT count(enrollment_id) AS enrolled
    FROM courses LEFT JOIN enrollments USING (course_id)
    GROUP BY course_id
), loads AS (
    SELECT count(DISTINCT student_id) AS student_count
    FROM teachers JOIN courses USING (teacher_id) JOIN enrollments USING (course_id)
    GROUP BY teacher_id
)
SELECT (SELECT count(DISTINCT student_id) * 100 FROM enrollments) / (SELECT nullif(count(*), 0) FROM students)
           AS enrolled_percentage,
       (SELECT avg(student_count) FROM loads) AS mean_students_per_teacher,
       count(*) FILTER (enrolled = 0) AS empty_courses,
       avg(enrolled) AS mean_students_per_course
FROM sizes
