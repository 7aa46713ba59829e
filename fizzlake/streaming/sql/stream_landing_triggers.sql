-- with: landing_trigger
SELECT table_name, event_time::DATE AS event_day, count(*) AS trigger_count,
       count(*) FILTER (in_utc(received_at) > event_time + INTERVAL 1 HOUR) AS late_count
FROM landing_trigger
JOIN (SELECT DISTINCT event_id, received_at FROM landing_events) USING (event_id)
GROUP BY table_name, event_day
