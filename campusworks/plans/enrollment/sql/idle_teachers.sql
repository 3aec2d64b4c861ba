SELECT teacher_id, teacher_name
FROM teachers ANTI JOIN courses USING (teacher_id)
