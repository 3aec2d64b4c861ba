WITH inserts AS (
    SELECT DISTINCT *,
           CASE entity WHEN 'student' THEN student_id::VARCHAR
                       WHEN 'teacher' THEN teacher_id::VARCHAR
                       WHEN 'course' THEN course_id::VARCHAR
                       WHEN 'enrollment' THEN student_id || '/' || course_id
                       WHEN 'evaluation' THEN evaluation_id::VARCHAR END AS row_key
    FROM record_changes WHERE op = 'I'
), stored (entity, row_key) AS (
    SELECT 'student', student_id::VARCHAR FROM students
    UNION ALL SELECT 'teacher', teacher_id::VARCHAR FROM teachers
    UNION ALL SELECT 'course', course_id::VARCHAR FROM courses
    UNION ALL SELECT 'enrollment', student_id || '/' || course_id FROM enrollments
    UNION ALL SELECT 'evaluation', evaluation_id::VARCHAR FROM evaluations
)
SELECT change_id, 'key_exists' AS violation, entity FROM inserts SEMI JOIN stored USING (entity, row_key)
UNION ALL
SELECT change_id, 'key_repeated', entity FROM inserts
QUALIFY count(row_key) OVER (PARTITION BY entity, row_key) > 1
UNION ALL
SELECT change_id, 'unknown_teacher', entity FROM inserts ANTI JOIN teachers USING (teacher_id)
WHERE entity = 'course' AND teacher_id IS NOT NULL
UNION ALL
SELECT change_id, 'unknown_student', entity FROM inserts ANTI JOIN students USING (student_id)
WHERE entity = 'enrollment' AND student_id IS NOT NULL
UNION ALL
SELECT change_id, 'unknown_course', entity FROM inserts ANTI JOIN courses USING (course_id)
WHERE entity = 'enrollment' AND course_id IS NOT NULL
UNION ALL
SELECT change_id, 'unknown_enrollment', entity FROM inserts ANTI JOIN enrollments USING (enrollment_id)
WHERE entity = 'evaluation' AND enrollment_id IS NOT NULL
