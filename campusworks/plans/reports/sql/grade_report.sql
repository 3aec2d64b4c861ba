WITH totals AS (
    SELECT student_id, course_id, first_name || ' ' || last_name AS student_name, course_name, teacher_name,
           (sum(v.grade) * 100)::BIGINT AS cents, count(v.grade) AS n
    FROM evaluations v
    JOIN enrollments USING (enrollment_id)
    JOIN students USING (student_id)
    JOIN courses USING (course_id)
    JOIN teachers USING (teacher_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (cents, n), ((2 * cents + sign(cents) * n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS mean_grade
FROM totals
