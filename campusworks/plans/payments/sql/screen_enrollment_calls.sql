SELECT call_id, q.student_id, q.course_id,
       CASE WHEN q.student_id IS NULL OR q.course_id IS NULL THEN 'missing_input'
            WHEN s.student_id IS NULL THEN 'unknown_student'
            WHEN c.course_id IS NULL THEN 'unknown_course'
            WHEN c.price IS NULL THEN 'no_price'
            WHEN s.balance < c.price THEN 'low_balance'
            WHEN EXISTS (FROM enrollments e WHERE e.student_id = q.student_id AND e.course_id = q.course_id)
                THEN 'already_enrolled'
            ELSE 'ok' END AS verdict
FROM service_calls q LEFT JOIN students s USING (student_id) LEFT JOIN courses c USING (course_id)
WHERE service = 'enroll'
