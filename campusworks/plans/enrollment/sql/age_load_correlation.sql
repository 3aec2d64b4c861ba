WITH loads AS (
    SELECT student_id, (20250228 - strftime(birthday, '%Y%m%d')::BIGINT) // 10000 AS age, count(*) AS course_count
    FROM students JOIN enrollments USING (student_id)
    WHERE birthday IS NOT NULL
    GROUP BY student_id, birthday
)
SELECT count(*) AS student_count,
       CASE WHEN min(age) < max(age) AND min(course_count) < max(course_count)
            THEN corr(age, course_count) END AS correlation
FROM loads
