WITH assignments AS (
    SELECT course_id, teacher_id FROM courses
    UNION
    SELECT course_id, teacher_id FROM record_changes WHERE entity = 'course' AND op IN ('I', 'U')
)
SELECT course_id, count(teacher_id) AS teacher_count, count(*) OVER () AS total_rows
FROM assignments
WHERE course_id IS NOT NULL
GROUP BY course_id
HAVING teacher_count > 1
