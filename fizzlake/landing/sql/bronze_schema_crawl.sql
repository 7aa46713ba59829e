-- with: landed_values
WITH headers AS (
    SELECT table_name, name, count(*) AS file_count
    FROM (SELECT table_name, unnest(names) AS name FROM landed_headers WHERE reason IS NULL)
    GROUP BY ALL
), contents AS (
    SELECT table_name, name, count(*) AS value_count,
           CASE count(*) WHEN count(as_integer(text)) THEN 'int'
                         WHEN count(as_number(text)) THEN 'double'
                         WHEN count(as_date(text)) THEN 'date' END AS data_type
    FROM landed_values WHERE text IS NOT NULL GROUP BY table_name, name
)
SELECT table_name, name AS column_name, coalesce(data_type, 'string') AS data_type, file_count,
       coalesce(value_count, 0) AS value_count
FROM headers LEFT JOIN contents USING (table_name, name)
