SELECT file_id, object_key, in_utc(landed_at) AS landed_at, strlen(body) AS size_bytes,
       (row_number() OVER versions)::INTEGER AS version_no,
       lead(file_id) OVER versions IS NULL AS is_current,
       nullif(first_value(file_id) OVER copies, file_id) AS duplicate_of
FROM landing_files
WINDOW versions AS (PARTITION BY object_key ORDER BY landed_at, file_id),
       copies AS (PARTITION BY table_name, body ORDER BY landed_at, file_id)
