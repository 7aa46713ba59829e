WITH events AS (
    SELECT DISTINCT event_id, CASE WHEN json_valid(payload) THEN payload END AS event
    FROM landing_events
), decoded AS (
    SELECT event_id, event ->> '$.source' AS source, event ->> '$.time' AS time_text,
           event ->> '$.detail.eventName' AS call_name,
           event ->> '$.detail.requestParameters.bucketName' AS bucket_name,
           event ->> '$.detail.requestParameters.key' AS object_key
    FROM events
)
SELECT event_id, bucket_name, object_key,
       CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) END AS table_name,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ') END AS event_time
FROM decoded
WHERE source = 'object.store' AND call_name IN ('PutObject', 'CompleteMultipartUpload')
  AND bucket_name = 'lake-landing'
