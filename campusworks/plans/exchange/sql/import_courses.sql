WITH cells AS (
    SELECT row_id, upload_id, header_line,
           nullif(trim(course_name, ' '), '') AS course_name,
           nullif(trim(price, ' '), '') AS price_text,
           nullif(trim(seats, ' '), '') AS seats_text
    FROM upload_rows WHERE sheet_kind = 'courses'
), typed AS (
    SELECT *,
           CASE WHEN price_text SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?'
                THEN try_cast(price_text AS DECIMAL(10, 2)) END AS price,
           CASE WHEN seats_text SIMILAR TO '[+-]?[0-9]+' THEN try_cast(seats_text AS INTEGER) END AS seats
    FROM cells
), judged AS (
    SELECT *, coalesce(
        list_has_all(string_split(header_line, ','), ['course_name', 'price', 'seats'])
        AND length(course_name) <= 255
        AND (price_text IS NULL OR price IS NOT NULL)
        AND (seats_text IS NULL OR seats IS NOT NULL), false) AS good
    FROM typed
), failed AS (
    SELECT upload_id FROM judged WHERE NOT good
)
SELECT row_id, upload_id, 'loaded' AS outcome,
       row_number() OVER (ORDER BY row_id) + (SELECT coalesce(max(course_id), 0) FROM courses) AS course_id,
       course_name, price, seats
FROM judged ANTI JOIN failed USING (upload_id)
UNION ALL
SELECT row_id, upload_id, CASE WHEN good THEN 'rolled_back' ELSE 'bad' END, NULL, NULL, NULL, NULL
FROM judged SEMI JOIN failed USING (upload_id)
