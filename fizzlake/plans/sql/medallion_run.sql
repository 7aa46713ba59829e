-- with: sales_cleaned_per_file, channel_lookup
WITH bronze AS (
    SELECT file_id, count(*) AS row_count, bool_or(sale_date IS NULL OR brand_nm IS NULL) AS failed
    FROM landing_to_bronze GROUP BY file_id
), silver AS (
    SELECT file_id, count(*) AS row_count, sum_to_cents(dollars) AS total_volume,
           bool_or(trade_group_desc IS NULL) AS failed,
           bool_or(as_integer(sale_year) IS NULL OR as_integer(sale_month) IS NULL) AS lacks_key
    FROM sales_cleaned_per_file LEFT JOIN channel_lookup USING (trade_chnl_desc) GROUP BY file_id
), runs AS (
    SELECT file_id, b.row_count AS bronze_rows, s.row_count AS silver_rows, s.total_volume,
           CASE WHEN table_name NOT IN (SELECT table_name FROM control_items) THEN 1
                WHEN reason IS NOT NULL THEN 2 WHEN b.failed THEN 3 WHEN s.failed THEN 4
                WHEN s.lacks_key THEN 5 ELSE 6 END AS reached
    FROM landed_headers LEFT JOIN bronze b USING (file_id) LEFT JOIN silver s USING (file_id)
    WHERE contains(table_name, 'sales')
)
SELECT file_id, CASE WHEN reached = 6 THEN 'completed' ELSE 'failed' END AS status,
       ['config', 'landing', 'bronze', 'silver', 'gold'][reached] AS stopped_at,
       coalesce(CASE WHEN reached >= 3 THEN bronze_rows END, 0) AS bronze_rows,
       coalesce(CASE WHEN reached >= 4 THEN silver_rows END, 0) AS silver_rows,
       coalesce(CASE WHEN reached = 6 THEN silver_rows END, 0) AS published_rows,
       coalesce(CASE WHEN reached = 6 THEN total_volume END, 0) AS published_volume
FROM runs
