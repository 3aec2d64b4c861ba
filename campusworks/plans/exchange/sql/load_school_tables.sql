WITH good_teachers AS (
    SELECT teacher_id AS id FROM teachers WHERE length(teacher_name) <= 255
), good_students AS (
    SELECT student_id AS id FROM students
    WHERE greatest(length(first_name), length(last_name), length(street_address)) <= 255
), good_courses AS (
    SELECT course_id AS id FROM courses
    WHERE length(course_name) <= 255 AND (teacher_id IS NULL OR teacher_id IN (FROM good_teachers))
), good_enrollments AS (
    SELECT enrollment_id AS id FROM enrollments
    WHERE student_id IN (FROM good_students) AND course_id IN (FROM good_courses)
), good_evaluations AS (
    SELECT evaluation_id AS id FROM evaluations
    WHERE enrollment_id IS NULL OR enrollment_id IN (FROM good_enrollments)
), counts (table_name, loaded, highest, delivered) AS (
    SELECT 'teachers', count(*), max(id), (SELECT count(*) FROM teachers) FROM good_teachers
    UNION ALL SELECT 'students', count(*), max(id), (SELECT count(*) FROM students) FROM good_students
    UNION ALL SELECT 'courses', count(*), max(id), (SELECT count(*) FROM courses) FROM good_courses
    UNION ALL SELECT 'enrollments', count(*), max(id), (SELECT count(*) FROM enrollments) FROM good_enrollments
    UNION ALL SELECT 'evaluations', count(*), max(id), (SELECT count(*) FROM evaluations) FROM good_evaluations
)
SELECT table_name, loaded, delivered - loaded AS rejected, coalesce(highest, 0) + 1 AS next_id
FROM counts
