-- with: landing_trigger, landed_values
WITH requests AS (
    SELECT event_id, table_name, c.table_name IS NOT NULL AS is_configured,
           (SELECT arg_max(f.file_id, (f.landed_at, f.file_id)) FROM landing_files f
            WHERE f.table_name = c.table_name AND f.object_key = r.object_key
              AND (r.event_time IS NULL OR in_utc(f.landed_at) <= r.event_time)) AS file_id
    FROM landing_trigger r LEFT JOIN control_items c USING (table_name)
), judged AS (
    SELECT r.*, CASE WHEN NOT is_configured THEN 'No configuration found'
                     WHEN file_id IS NULL THEN 'File not found'
                     WHEN reason IS NOT NULL THEN 'Data Quality check failed' END AS message
    FROM requests r LEFT JOIN landed_headers USING (file_id)
), counts AS (
    SELECT file_id, count(DISTINCT line_no) AS lines FROM landed_values GROUP BY file_id
)
SELECT event_id, table_name, file_id, if(message IS NULL, 'completed', 'failed') AS status, message,
       coalesce(lines, 0) AS record_count
FROM judged LEFT JOIN counts USING (file_id)
