SELECT call_id, called_at,
       CASE WHEN c.lon IS NULL OR c.lat IS NULL THEN 'missing_input'
            WHEN abs(c.lon) <= 180 AND abs(c.lat) <= 90 THEN 'saved'
            ELSE 'bad_point' END AS verdict,
       CASE WHEN verdict = 'saved' THEN c.lon END AS lon,
       CASE WHEN verdict = 'saved' THEN c.lat END AS lat
FROM service_calls c
WHERE service = 'checkin'
