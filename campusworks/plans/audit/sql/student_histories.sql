SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY stamp DESC, change_id DESC) AS row_no,
       change_id, op, stamp, actor, last_name, balance
FROM (SELECT DISTINCT * FROM record_changes)
WHERE entity = 'student' AND student_id IS NOT NULL
