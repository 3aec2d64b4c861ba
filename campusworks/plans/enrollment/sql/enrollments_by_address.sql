SELECT street_address, count(*) AS enrolled,
       row_number() OVER (ORDER BY count(*) DESC, street_address) AS row_no
FROM students JOIN enrollments USING (student_id)
GROUP BY street_address
