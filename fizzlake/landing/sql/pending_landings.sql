-- with: landing_trigger
WITH compared AS (
    SELECT table_name, event_time,
           (SELECT max(in_utc(last_processed)) FROM status_updates u
            WHERE u.table_name = t.table_name AND layer = 'silver'
              AND processing_status = 'completed') AS last_success_at
    FROM landing_trigger t WHERE table_name IS NOT NULL AND event_time IS NOT NULL
)
SELECT table_name, table_name IN (SELECT table_name FROM control_items) AS is_configured,
       count(*) AS trigger_count, last_success_at,
       count(*) FILTER (event_time > last_success_at OR last_success_at IS NULL) AS pending_count,
       min(event_time) FILTER (event_time > last_success_at OR last_success_at IS NULL)
           AS oldest_pending_at
FROM compared GROUP BY table_name, last_success_at
