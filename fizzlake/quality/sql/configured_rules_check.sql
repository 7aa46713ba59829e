-- with: quality_rules_expanded, landed_values
WITH contents AS (
    SELECT file_id, name AS column_name, count(*) AS line_count, count(*) - count(text) AS nulls,
           count(text) - count(as_integer(text)) AS not_integer,
           count(text) - count(as_number(text)) AS not_double,
           count(text) - count(as_date(text)) AS not_date
    FROM landed_values GROUP BY file_id, name
), sizes AS (SELECT DISTINCT file_id, line_count FROM contents)
SELECT file_id, rule_text, coalesce(sizes.line_count, 0) AS total_rows,
       CASE WHEN NOT list_contains(names, column_name) THEN NULL
            WHEN rule_type = 'IsComplete' THEN coalesce(nulls, 0)
            WHEN argument = 'integer' THEN coalesce(not_integer, 0)
            WHEN argument = 'double' THEN coalesce(not_double, 0)
            WHEN argument = 'date' THEN coalesce(not_date, 0) END AS failing_rows,
       CASE (CASE WHEN rule_type = 'ColumnCount' THEN len(names) > try_cast(argument AS DOUBLE)
                  ELSE failing_rows = 0 END)
            WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'error' END AS outcome
FROM landed_headers
JOIN quality_rules_expanded USING (table_name)
LEFT JOIN sizes USING (file_id)
LEFT JOIN contents USING (file_id, column_name)
WHERE reason IS NULL AND layer = 'bronze'
