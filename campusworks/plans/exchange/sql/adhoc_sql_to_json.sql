SELECT course_id, course_name, price, count(enrollment_id) AS enrolled, avg(grade) AS mean_grade
FROM courses LEFT JOIN enrollments USING (course_id)
WHERE price IS NULL OR price >= 100
GROUP BY ALL
