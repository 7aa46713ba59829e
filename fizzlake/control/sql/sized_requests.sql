-- Each request once, with its size class.
SELECT DISTINCT *,
       CASE WHEN payload_size_mb < 400 THEN 'small'
            WHEN payload_size_mb < 10000 THEN 'medium' ELSE 'large' END AS size_class
FROM load_requests
