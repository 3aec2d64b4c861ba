SELECT student_id, first_name, last_name, count(*) AS course_count,
       row_number() OVER (ORDER BY count(*) DESC, student_id) AS row_no
FROM students JOIN enrollments USING (student_id)
GROUP BY student_id, first_name, last_name
QUALIFY row_no <= 10
