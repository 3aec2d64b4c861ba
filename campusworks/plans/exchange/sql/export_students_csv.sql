SELECT student_id, nullif(first_name, '') AS first_name, last_name,
       nullif(street_address, '') AS street_address,
       strftime(s.birthday, '%Y-%m-%d') AS birthday,
       strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS modified_at,
       balance::VARCHAR AS balance
FROM students s
WHERE last_name ILIKE '%ez%' AND s.birthday BETWEEN DATE '1980-01-01' AND DATE '2007-12-31'
