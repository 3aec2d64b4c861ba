WITH matches AS (
    SELECT 'by_grade' AS search_name, 1 AS page, * FROM enrollments WHERE grade = 7.5
    UNION ALL
    SELECT 'by_time', 3, * FROM enrollments
    WHERE contains(strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), '2024-0')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY search_name ORDER BY student_id, course_id) AS row_no,
           count(*) OVER (PARTITION BY search_name) AS total_rows
    FROM matches
)
SELECT search_name, row_no, student_id, course_id, modified_at, grade, total_rows,
       (total_rows + 29) // 30 AS page_count, 30 * page < total_rows AS has_next
FROM numbered
WHERE row_no BETWEEN 30 * page - 29 AND 30 * page
