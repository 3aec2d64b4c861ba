SELECT course_id, course_name, count(grade) AS grade_count, avg(grade) AS mean_grade
FROM courses LEFT JOIN enrollments USING (course_id)
GROUP BY ALL
