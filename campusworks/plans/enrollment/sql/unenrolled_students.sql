SELECT student_id, first_name, last_name
FROM students ANTI JOIN enrollments USING (student_id)
