WITH latest AS (
    SELECT DISTINCT ON (table_name) * FROM status_updates
    ORDER BY last_processed DESC, update_id DESC
), latest_error AS (
    SELECT DISTINCT ON (table_name) table_name, error_message FROM status_updates
    WHERE error_message <> '' ORDER BY last_processed DESC, update_id DESC
)
SELECT table_name,
       coalesce(u.processing_status, c.processing_status) AS processing_status,
       coalesce(strftime(in_utc(u.last_processed), '%Y-%m-%dT%H:%M:%S.%f'), c.last_processed)
           AS last_processed,
       coalesce(u.record_count, c.record_count) AS record_count,
       coalesce(e.error_message, c.error_message) AS error_message,
       c.table_name IS NULL AS is_new
FROM control_items c
FULL JOIN latest u USING (table_name)
LEFT JOIN latest_error e USING (table_name)
