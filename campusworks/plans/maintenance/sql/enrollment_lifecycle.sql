WITH added AS (
    SELECT DISTINCT student_id, course_id
    FROM service_calls
    SEMI JOIN students USING (student_id)
    SEMI JOIN courses USING (course_id)
    ANTI JOIN enrollments USING (student_id, course_id)
    WHERE service = 'enroll'
), staying AS (
    SELECT * FROM enrollments ANTI JOIN added USING (student_id)
), versions (stage, course_id, grade) AS (
    SELECT unnest([0, 1, 2]), course_id, grade FROM enrollments
    UNION ALL SELECT 1, course_id, NULL FROM added
    UNION ALL SELECT 2, course_id, 8.5 FROM added
    UNION ALL SELECT 3, course_id, grade FROM staying
    UNION ALL SELECT 4, course_id, grade FROM staying
    WHERE student_id IS DISTINCT FROM (SELECT max(student_id) FROM students ANTI JOIN added USING (student_id))
)
SELECT course_id, stage, count(v.course_id) AS enrolled, avg(grade) AS mean_grade
FROM (SELECT course_id, unnest([0, 1, 2, 3, 4]) AS stage FROM courses)
LEFT JOIN versions v USING (course_id, stage)
GROUP BY ALL
