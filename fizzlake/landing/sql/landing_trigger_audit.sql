-- with: landing_trigger
SELECT object_key, count(DISTINCT file_id) AS file_count, count(DISTINCT event_id) AS trigger_count,
       min(event_time) AS first_trigger_at,
       CASE WHEN trigger_count < file_count THEN 'missed'
            WHEN trigger_count > file_count THEN 'extra' ELSE 'ok' END AS outcome
FROM landing_files LEFT JOIN landing_trigger USING (object_key)
GROUP BY object_key
