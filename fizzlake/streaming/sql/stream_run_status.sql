SELECT DISTINCT ON (table_name, layer) table_name, layer, update_id, processing_status,
       in_utc(last_processed) AS last_processed, record_count, error_message
FROM status_updates ORDER BY last_processed DESC, update_id DESC
