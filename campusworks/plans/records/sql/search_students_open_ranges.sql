SELECT student_id, first_name, last_name, birthday, modified_at, balance
FROM students
WHERE birthday >= DATE '1995-01-01'
  AND modified_at <= TIMESTAMPTZ '2024-09-01 00:00:00+00'
  AND contains(strftime(birthday, '%Y-%m-%d'), '-0')
  AND balance = 0
