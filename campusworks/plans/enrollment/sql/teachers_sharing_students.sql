WITH taught AS (
    SELECT DISTINCT student_id, teacher_id, teacher_name
    FROM teachers JOIN courses USING (teacher_id) JOIN enrollments USING (course_id)
)
SELECT DISTINCT a.teacher_id AS teacher1_id, a.teacher_name AS teacher1_name,
       b.teacher_id AS teacher2_id, b.teacher_name AS teacher2_name
FROM taught a JOIN taught b ON a.student_id = b.student_id AND a.teacher_id <> b.teacher_id
