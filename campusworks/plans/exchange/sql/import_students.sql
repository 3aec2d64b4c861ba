WITH cells AS (
    SELECT row_id, upload_id, header_line, student_id,
           nullif(trim(first_name, ' '), '') AS first_name,
           nullif(trim(last_name, ' '), '') AS last_name,
           nullif(trim(street_address, ' '), '') AS street_address,
           nullif(trim(birthday, ' '), '') AS birthday_text,
           trim(balance, ' ') AS balance_text
    FROM upload_rows WHERE sheet_kind = 'students'
), judged AS (
    SELECT *,
           CASE WHEN birthday_text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND birthday_text >= '0001'
                THEN try_cast(birthday_text AS DATE) END AS birthday,
           CASE WHEN balance_text SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?'
                THEN try_cast(balance_text AS DECIMAL(10, 2)) END AS balance,
           CASE WHEN NOT list_has_all(
                    string_split(header_line, ','),
                    ['first_name', 'last_name', 'street_address', 'birthday', 'balance']
                ) THEN 'missing_columns'
                WHEN (length(first_name) <= 255 AND length(last_name) <= 255 AND length(street_address) <= 255)
                    IS NOT TRUE THEN 'bad_text'
                WHEN birthday_text IS NOT NULL AND birthday IS NULL THEN 'bad_birthday'
                WHEN balance IS NULL THEN 'bad_balance'
                ELSE 'ok' END AS verdict
    FROM cells
), good AS (
    SELECT * FROM judged WHERE verdict = 'ok'
), incoming AS (
    SELECT * FROM good WHERE student_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY student_id)
    UNION ALL
    SELECT * REPLACE (
        row_number() OVER (ORDER BY row_id)
        + coalesce(greatest((SELECT max(student_id) FROM students), (SELECT max(student_id) FROM good)), 0)
        AS student_id
    )
    FROM good WHERE student_id IS NULL
)
SELECT student_id, i.first_name, i.last_name, i.street_address, i.birthday, i.balance,
       CASE WHEN s.student_id IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE s.modified_at END
           AS modified_at,
       CASE WHEN s.student_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM incoming i LEFT JOIN students s USING (student_id)
UNION ALL
SELECT student_id, first_name, last_name, street_address, birthday, balance, modified_at, 'kept'
FROM students ANTI JOIN incoming USING (student_id)
