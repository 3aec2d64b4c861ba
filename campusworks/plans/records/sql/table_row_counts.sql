SELECT 'teachers' AS table_name, count(*) AS row_count FROM teachers
UNION ALL SELECT 'students', count(*) FROM students
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'evaluations', count(*) FROM evaluations
