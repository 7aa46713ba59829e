-- with: sales_cleaned_per_file
WITH sums AS (
    SELECT file_id, count(dollars) AS sales, sum_to_cents(dollars) AS dollars
    FROM landed_headers LEFT JOIN sales_cleaned_per_file USING (file_id)
    WHERE reason IS NULL AND contains(table_name, 'sales') GROUP BY file_id
), versions AS (
    SELECT *, file_id = first_value(file_id) OVER newest_first AS stays,
           first_value(file_id) OVER newest_first AS last_version
    FROM sums JOIN landing_files USING (file_id)
    WINDOW newest_first AS (PARTITION BY table_name, object_key ORDER BY landed_at DESC, file_id DESC)
)
SELECT file_id, if(stays, NULL, last_version) AS replaced_by, if(stays, 0, sales) AS removed_rows,
       if(stays, 0, dollars) AS removed_volume, if(stays, sales, 0) AS silver_rows,
       if(stays, sales, 0) AS fact_rows, if(stays, dollars, 0) AS fact_volume
FROM versions
