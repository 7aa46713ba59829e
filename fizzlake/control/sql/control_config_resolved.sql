WITH items AS (
    SELECT *,
           [lower(n) FOR n IN quality_rules.critical_columns IF n IS NOT NULL] AS critical,
           [lower(n) FOR n IN coalesce(partition_keys, partition_columns) IF n IS NOT NULL] AS parts
    FROM control_items
)
SELECT table_name,
       CASE WHEN contains(table_name, 'sales') THEN 'tab' ELSE 'comma' END AS field_separator,
       table_name || '_silver' AS silver_table,
       quality_rules.remove_duplicates IS NOT FALSE AS remove_duplicates,
       coalesce(array_to_string([n FOR n, i IN critical IF list_position(critical, n) = i], ','),
                '') AS critical_columns,
       coalesce(array_to_string([n FOR n, i IN parts IF list_position(parts, n) = i], ','), '')
           AS partition_by,
       coalesce(len(schema_mapping), 0)::INTEGER AS mapping_count
FROM items
