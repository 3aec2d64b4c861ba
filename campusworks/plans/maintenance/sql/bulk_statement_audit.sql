WITH raised AS (
    SELECT * REPLACE (CASE WHEN grade BETWEEN 4.5 AND 5 THEN 5 ELSE grade END::DECIMAL(10, 2) AS grade)
    FROM enrollments
)
SELECT op, enrollment_id, student_id, course_id, grade,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS stamp, 'registrar' AS actor
FROM (
    SELECT 'U' AS op, * FROM raised WHERE grade = 5
    UNION ALL
    SELECT 'D', * FROM raised WHERE grade < 1 OR modified_at < TIMESTAMPTZ '2023-04-01 00:00:00+00'
)
