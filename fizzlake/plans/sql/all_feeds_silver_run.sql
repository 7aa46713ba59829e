-- with: landed_values
WITH feed_columns AS (
    SELECT table_name, list_distinct(flatten(list(names) FILTER (reason IS NULL))) AS names
    FROM landed_headers GROUP BY table_name
), feeds AS (
    SELECT f.table_name, c.table_name IS NOT NULL AS is_configured,
           c.quality_rules.remove_duplicates IS NOT FALSE AS remove_duplicates,
           coalesce([lower(n) FOR n IN c.quality_rules.critical_columns IF lower(n) IN f.names], [])
               AS critical
    FROM feed_columns f LEFT JOIN control_items c USING (table_name)
), records AS (
    SELECT table_name,
           coalesce(list(name ORDER BY name) FILTER (text IS NOT NULL), []) AS filled,
           coalesce(list(text ORDER BY name) FILTER (text IS NOT NULL), []) AS texts
    FROM landed_values GROUP BY table_name, file_id, line_no
)
SELECT f.table_name, CASE WHEN is_configured THEN 'completed' ELSE 'failed' END AS status,
       count(filled) AS rows_read,
       CASE WHEN remove_duplicates
            THEN count(DISTINCT (filled, texts)) FILTER (list_has_all(filled, critical))
            ELSE count(*) FILTER (list_has_all(filled, critical)) END AS record_count,
       CASE WHEN NOT is_configured THEN 'Configuration not found for table: ' || f.table_name END
           AS error_message
FROM feeds f LEFT JOIN records r ON r.table_name = f.table_name AND is_configured
GROUP BY f.table_name, is_configured, remove_duplicates
