WITH gone_students AS (
    SELECT student_id FROM students
    WHERE student_id IN (SELECT student_id FROM record_changes WHERE entity = 'student' AND op = 'D')
), gone_courses AS (
    SELECT course_id FROM courses
    WHERE course_id IN (SELECT course_id FROM record_changes WHERE entity = 'course' AND op = 'D')
)
SELECT 'students' AS table_name, student_id AS record_id, 'requested' AS cause FROM gone_students
UNION ALL
SELECT 'courses', course_id, 'requested' FROM gone_courses
UNION ALL
SELECT 'enrollments', enrollment_id,
       CASE WHEN c.course_id IS NULL THEN 'student' WHEN s.student_id IS NULL THEN 'course' ELSE 'both' END
FROM enrollments LEFT JOIN gone_students s USING (student_id) LEFT JOIN gone_courses c USING (course_id)
WHERE s.student_id IS NOT NULL OR c.course_id IS NOT NULL
