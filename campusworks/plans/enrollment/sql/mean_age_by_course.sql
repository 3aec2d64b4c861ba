SELECT course_id, course_name, avg((20250228 - strftime(birthday, '%Y%m%d')::BIGINT) // 10000) AS mean_age
FROM courses JOIN enrollments USING (course_id) JOIN students USING (student_id)
GROUP BY ALL
