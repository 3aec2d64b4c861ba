WITH calls AS (
    SELECT call_id, called_at, lon, lat, coalesce(subject_kind, 'student') AS kind,
           CASE kind WHEN 'student' THEN student_id WHEN 'teacher' THEN teacher_id ELSE course_id END AS id
    FROM service_calls WHERE service = 'locate'
), records (kind, id) AS (
    SELECT 'student', student_id FROM students
    UNION ALL SELECT 'teacher', teacher_id FROM teachers
    UNION ALL SELECT 'course', course_id FROM courses
), judged AS (
    SELECT calls.*,
           CASE WHEN kind NOT IN ('student', 'teacher', 'course') THEN 'bad_kind'
                WHEN calls.id IS NULL OR lon IS NULL OR lat IS NULL THEN 'missing_input'
                WHEN records.id IS NULL THEN 'not_found'
                ELSE 'updated' END AS verdict
    FROM calls LEFT JOIN records USING (kind, id)
)
SELECT call_id, verdict,
       CASE WHEN verdict = 'updated' THEN first_value(lon) OVER newest END AS final_lon,
       CASE WHEN verdict = 'updated' THEN first_value(lat) OVER newest END AS final_lat
FROM judged
WINDOW newest AS (PARTITION BY verdict, kind, id ORDER BY called_at DESC, call_id DESC)
