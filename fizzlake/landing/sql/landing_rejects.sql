-- with: landed_headers
SELECT file_id, reason, NULL AS line_text FROM landed_headers WHERE reason IS NOT NULL
UNION ALL
SELECT file_id,
       CASE WHEN fields IS NULL THEN 'unclosed_quote'
            WHEN len(fields) < len(names) THEN 'too_few_fields' ELSE 'too_many_fields' END,
       line
FROM landed_headers JOIN landed_text USING (file_id)
WHERE reason IS NULL AND len(fields) IS DISTINCT FROM len(names)
