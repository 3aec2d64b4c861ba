SELECT teacher_id, teacher_name, modified_at, note,
       (row_number() OVER (ORDER BY teacher_id) + 29) // 30 AS page_no,
       count(*) OVER () AS total_rows
FROM teachers
WHERE teacher_name ILIKE '%Ar%'
  AND modified_at BETWEEN TIMESTAMPTZ '2023-09-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'
