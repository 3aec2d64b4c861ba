SELECT student_id, first_name, last_name, street_address,
       strftime(s.birthday, '%Y-%m-%d') AS birthday,
       strftime(s.modified_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS modified_at,
       balance, '********' AS note,
       (row_number() OVER (ORDER BY student_id) + 29) // 30 AS page_no,
       count(*) OVER () AS total_rows
FROM students s
WHERE first_name ILIKE '%AR%'
  AND street_address ILIKE '%c_lle%villa%'
  AND s.birthday BETWEEN DATE '1990-01-01' AND DATE '2006-12-31'
