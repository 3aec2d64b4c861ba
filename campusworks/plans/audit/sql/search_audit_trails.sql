WITH changes AS (
    SELECT DISTINCT *, strftime(stamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stamp_text FROM record_changes
)
SELECT change_id, entity,
       CASE entity WHEN 'course' THEN course_id WHEN 'teacher' THEN teacher_id ELSE student_id END AS record_id,
       op, stamp, actor,
       (row_number() OVER (PARTITION BY entity ORDER BY record_id NULLS LAST, change_id) + 29) // 30 AS page_no,
       count(*) OVER (PARTITION BY entity) AS total_rows
FROM changes
WHERE (entity = 'student' AND op ILIKE '%u%' AND last_name ILIKE '%ez%')
   OR (entity = 'course' AND contains(stamp_text, '-12-') AND record_name ILIKE '%A%')
   OR (entity = 'teacher' AND actor ILIKE '%TOR%')
   OR (entity = 'enrollment' AND contains(stamp_text, '2024-11') AND contains(student_id::VARCHAR, '1'))
