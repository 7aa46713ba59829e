-- Without processed_timestamp, which is the time of the run.
SELECT * EXCLUDE (processed_timestamp), 'silver' AS processing_layer,
       'bronze_to_silver' AS job_name,
       concat_ws(',', CASE WHEN sale_date IS NULL THEN 'sale_date' END,
                      CASE WHEN brand_nm IS NULL THEN 'brand_nm' END,
                      CASE WHEN trade_group_desc IS NULL THEN 'trade_group_desc' END)
           AS failed_columns,
       failed_columns = '' AS data_quality_passed
FROM sales_silver
