SELECT c.course_id, c.course_name, t.teacher_name, c.price, c.seats,
       json_extract_string(CASE WHEN json_valid(c.translations) THEN c.translations END, '$.esp')
           AS translated_name,
       (SELECT avg(grade) FROM enrollments e WHERE e.course_id = c.course_id) AS mean_grade,
       (row_number() OVER (ORDER BY c.course_id) + 29) // 30 AS page_no,
       count(*) OVER () AS total_rows
FROM courses c JOIN teachers t USING (teacher_id)
