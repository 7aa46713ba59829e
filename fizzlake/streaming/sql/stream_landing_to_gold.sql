-- with: medallion_run
SELECT file_id, as_date(sale_date) AS sale_date, as_integer(sale_year) AS sale_year,
       as_integer(sale_month) AS sale_month, brand_nm, trade_group_desc, btlr_org_lvl_c_desc,
       dollars AS volume
FROM sales_cleaned_per_file
JOIN medallion_run USING (file_id) JOIN channel_lookup USING (trade_chnl_desc)
WHERE status = 'completed'
