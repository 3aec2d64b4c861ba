SELECT c.course_id, c.course_name, t.teacher_name,
       json_extract(CASE WHEN json_valid(c.translations) THEN c.translations END, '$.eng')::VARCHAR
           AS translation_json,
       (row_number() OVER (ORDER BY c.course_id) + 29) // 30 AS page_no
FROM courses c JOIN teachers t USING (teacher_id)
WHERE c.course_name ILIKE '%ICA%' AND t.teacher_name ILIKE '%ar%'
