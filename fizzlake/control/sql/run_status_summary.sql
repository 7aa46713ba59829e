WITH runs AS (SELECT DISTINCT * FROM status_updates)
SELECT table_name, layer, count(*) AS run_count,
       count(*) FILTER (processing_status = 'failed') AS failed_runs,
       failed_runs / run_count AS failure_rate,
       coalesce(sum(record_count) FILTER (processing_status = 'completed'), 0)::BIGINT
           AS records_written,
       max(in_utc(last_processed)) FILTER (processing_status = 'completed') AS last_success_at,
       (SELECT f.error_message FROM runs f
        WHERE f.table_name = r.table_name AND f.layer IS NOT DISTINCT FROM r.layer
          AND f.processing_status = 'failed' AND f.error_message <> ''
        GROUP BY f.error_message ORDER BY count(*) DESC, f.error_message LIMIT 1) AS usual_error
FROM runs r GROUP BY table_name, layer
