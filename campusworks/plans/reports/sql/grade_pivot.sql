SELECT student_id, first_name || ' ' || last_name AS student_name,
       max(v.grade) FILTER (course_name = 'Álgebra') AS algebra,
       max(v.grade) FILTER (course_name = 'Botánica') AS botanica,
       max(v.grade) FILTER (course_name = 'Cartografía') AS cartografia,
       max(v.grade) FILTER (course_name = 'Dibujo') AS dibujo
FROM evaluations v
JOIN enrollments USING (enrollment_id)
JOIN students USING (student_id)
JOIN courses USING (course_id)
GROUP BY ALL
