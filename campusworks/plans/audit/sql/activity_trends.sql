SELECT 'operation' AS panel, op AS label, count(DISTINCT change_id) AS operations
FROM record_changes GROUP BY ALL
UNION ALL
SELECT 'user', actor, count(DISTINCT change_id)
FROM record_changes WHERE actor IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'day', strftime(stamp AT TIME ZONE 'UTC', '%Y-%m-%d'), count(DISTINCT change_id)
FROM record_changes GROUP BY ALL
