WITH totals AS (
    SELECT course_name, count(enrollment_id) AS enrolled, (sum(grade) * 100)::BIGINT AS cents, count(grade) AS n
    FROM courses LEFT JOIN enrollments USING (course_id)
    GROUP BY ALL
), names AS (
    SELECT course_name, enrolled, ((2 * cents + sign(cents) * n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS mean_grade
    FROM totals
)
SELECT 'enrollment' AS chart, row_number() OVER (ORDER BY enrolled DESC, course_name) AS row_no, *
FROM names QUALIFY row_no <= 10
UNION ALL
SELECT 'grade', row_number() OVER (ORDER BY mean_grade DESC NULLS LAST, course_name) AS row_no, *
FROM names WHERE enrolled > 0 QUALIFY row_no <= 10
