SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY stamp DESC, change_id DESC) AS row_no,
       change_id, op, stamp, actor, student_id, teacher_id, course_id, evaluation_id
FROM (SELECT DISTINCT * FROM record_changes)
QUALIFY row_no <= 10
