WITH totals AS (
    SELECT ['both', 'course', 'teacher', 'all'][grouping(course_name, teacher_name) + 1] AS group_level,
           course_name, teacher_name, count(*) AS enrolled,
           (sum(grade) * 100)::BIGINT AS cents, count(grade) AS n
    FROM enrollments JOIN courses USING (course_id) JOIN teachers USING (teacher_id)
    GROUP BY CUBE (course_name, teacher_name)
)
SELECT group_level, coalesce(course_name, 'TOTAL') AS course_name,
       coalesce(teacher_name, 'TOTAL') AS teacher_name,
       ((2 * cents + sign(cents) * n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS mean_grade, enrolled
FROM totals
