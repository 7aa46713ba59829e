-- with: sized_requests
WITH targets (table_name, target_layer, check_layer, check_name, target_path) AS (
    SELECT table_name, 'Bronze', 'Landing', 'Structural and Schema Validation', bronze_path
    FROM control_items
    UNION ALL
    SELECT table_name, 'Silver', 'Silver', 'Completeness and Consistency', silver_path
    FROM control_items
    UNION ALL
    SELECT table_name, 'Gold', 'Gold', 'Accuracy and Business Rules', gold_path FROM control_items
)
SELECT request_id,
       CASE WHEN check_name IS NULL THEN 'failed' ELSE 'accepted' END AS status,
       CASE WHEN check_name IS NOT NULL THEN NULL
            WHEN r.table_name IN (SELECT table_name FROM control_items) THEN 'Unknown layer'
            ELSE 'No configuration found' END AS message,
       CASE WHEN check_name IS NOT NULL THEN size_class END AS size_class,
       check_layer, check_name, target_path
FROM sized_requests r LEFT JOIN targets USING (table_name, target_layer)
