SELECT 'teachers' AS report, teacher_id AS record_id, nullif(teacher_name, '') AS record_name,
       strftime(t.modified_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS modified_at,
       nullif(note, '') AS note, NULL AS price, NULL AS seats
FROM teachers t
WHERE t.modified_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
UNION ALL
SELECT 'courses', course_id, nullif(course_name, ''), NULL, NULL, price, seats
FROM courses
