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
)
SELECT row_id, upload_id, verdict,
       CASE WHEN verdict = 'ok' THEN birthday END AS birthday,
       CASE WHEN verdict = 'ok' THEN balance END AS balance
FROM judged
