"""Reference implementations of selected queries in DuckDB SQL, used by the tests to verify query results."""

EXACT_COPY_GROUPS_SQL = """
WITH contents AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), addresses AS (
    SELECT page_id,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1) ELSE '' END AS address
    FROM pages
), urls AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT page_id, urls.host, urls.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""
