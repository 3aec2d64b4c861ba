SELECT student_id, last_name, balance,
       (SELECT max(stamp) FROM record_changes c WHERE c.entity = 'student' AND c.student_id = s.student_id)
           AS last_updated
FROM students s
