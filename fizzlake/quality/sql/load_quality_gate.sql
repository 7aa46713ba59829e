SELECT load_id, count(*) AS row_count, count(*) - count(sale_date) AS null_dates,
       count(*) - count(brand_nm) AS null_brands,
       CASE WHEN null_dates = 0 AND null_brands = 0 THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN status = 'failed' THEN 'Data Quality check failed' END AS message,
       CASE WHEN status = 'failed' THEN 0 ELSE row_count END AS promoted_rows
FROM sales_bronze GROUP BY load_id
