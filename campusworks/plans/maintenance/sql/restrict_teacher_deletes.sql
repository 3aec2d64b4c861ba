SELECT teacher_id, (SELECT count(*) FROM courses c WHERE c.teacher_id = d.teacher_id) AS course_count,
       CASE WHEN teacher_id NOT IN (SELECT teacher_id FROM teachers) THEN 'not_found'
            WHEN teacher_id IN (SELECT teacher_id FROM courses) THEN 'refused'
            ELSE 'deleted' END AS verdict
FROM (SELECT DISTINCT teacher_id FROM record_changes WHERE entity = 'teacher' AND op = 'D') d
WHERE teacher_id IS NOT NULL
