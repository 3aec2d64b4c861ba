SELECT DISTINCT change_id, stamp, actor, op, detail, client_ip
FROM record_changes
WHERE actor = 'portal_web' AND op = 'U'
  AND (stamp AT TIME ZONE 'UTC')::DATE BETWEEN '2024-10-05' AND '2024-12-30'
  AND list_has_any(regexp_extract_all(lower(detail), '[\p{L}\p{N}]+'), ['beca', 'urgente'])
