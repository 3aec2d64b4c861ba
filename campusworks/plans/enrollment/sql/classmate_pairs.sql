WITH taken AS (
    SELECT DISTINCT student_id, course_id FROM enrollments SEMI JOIN students USING (student_id)
), best AS (
    SELECT a.student_id AS student_a, b.student_id AS student_b, count(*) AS common_courses
    FROM taken a JOIN taken b ON a.course_id = b.course_id AND a.student_id < b.student_id
    GROUP BY ALL
    ORDER BY common_courses DESC, student_a, student_b
    LIMIT 10
)
SELECT *, row_number() OVER (ORDER BY common_courses DESC, student_a, student_b) AS row_no
FROM best
