-- with: sized_requests
SELECT table_name, date_trunc('month', in_utc(requested_at))::DATE AS month_start, size_class,
       count(*) AS request_count,
       sum(payload_size_mb) FILTER (isfinite(payload_size_mb)) AS total_mb,
       max(payload_size_mb) FILTER (isfinite(payload_size_mb)) AS max_mb
FROM sized_requests GROUP BY ALL
