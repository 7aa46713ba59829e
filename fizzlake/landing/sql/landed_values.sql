-- Every field of every accepted data line.
-- with: landed_headers
SELECT file_id, table_name, landed_at, line_no, name, nullif(text, '') AS text
FROM (
    SELECT file_id, table_name, landed_at, line_no, unnest(names) AS name, unnest(fields) AS text
    FROM landed_headers JOIN landed_text USING (file_id)
    WHERE reason IS NULL AND line_no > 1 AND len(fields) = len(names)
)
