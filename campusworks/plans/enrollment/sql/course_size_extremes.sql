WITH sizes AS (
    SELECT course_id, course_name, count(enrollment_id) AS enrolled
    FROM courses LEFT JOIN enrollments USING (course_id)
    GROUP BY ALL
)
(SELECT 'largest' AS question, * FROM sizes WHERE enrolled > 0 ORDER BY enrolled DESC, course_id LIMIT 1)
UNION ALL
(SELECT 'smallest', * FROM sizes ORDER BY enrolled, course_id LIMIT 1)
