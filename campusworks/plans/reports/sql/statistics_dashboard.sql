SELECT 'enrollments' AS panel, row_number() OVER (ORDER BY course_name NULLS LAST) AS row_no,
       course_name AS label, count(enrollment_id) AS amount
FROM courses LEFT JOIN enrollments USING (course_id)
GROUP BY ROLLUP (course_name)
UNION ALL
SELECT 'balances', row_number() OVER (ORDER BY band), band, count(*)
FROM (
    SELECT CASE WHEN balance < 0 THEN 'Negativo'
                WHEN balance <= 1000 THEN '0-1000'
                WHEN balance <= 5000 THEN '1001-5000'
                ELSE 'Más de 5000' END AS band
    FROM students
)
GROUP BY band
UNION ALL
SELECT 'top_teachers', row_number() OVER (ORDER BY count(course_id) DESC, teacher_name) AS row_no,
       teacher_name, count(course_id)
FROM teachers LEFT JOIN courses USING (teacher_id)
GROUP BY teacher_name
QUALIFY row_no <= 5
