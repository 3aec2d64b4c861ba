WITH totals AS (
    SELECT student_id, first_name || ' ' || last_name AS student_name, count(*) AS evaluation_count,
           (sum(v.grade) * 100)::BIGINT AS cents, count(v.grade) AS n
    FROM evaluations v JOIN enrollments USING (enrollment_id) JOIN students USING (student_id)
    GROUP BY ALL
)
SELECT student_id, student_name, ((2 * cents + sign(cents) * n) // (2 * n) * 0.01)::DECIMAL(10, 2) AS mean_grade,
       evaluation_count, row_number() OVER (ORDER BY mean_grade DESC, student_id) AS row_no
FROM totals
WHERE mean_grade >= 7.5
