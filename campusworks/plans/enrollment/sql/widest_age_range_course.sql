SELECT course_id, course_name, (max(age) - min(age))::INTEGER AS age_range
FROM courses
JOIN enrollments USING (course_id)
JOIN (SELECT student_id, (20250228 - strftime(birthday, '%Y%m%d')::BIGINT) // 10000 AS age FROM students)
    USING (student_id)
GROUP BY ALL
ORDER BY age_range DESC NULLS LAST, course_id
LIMIT 1
