-- Without sales_id, which is only promised to be unique.
SELECT CASE WHEN has_date_key THEN sale_date END AS sale_date,
       CASE WHEN has_date_key THEN sale_year END AS sale_year,
       CASE WHEN has_date_key THEN sale_month END AS sale_month,
       brand_nm, trade_group_desc, btlr_org_lvl_c_desc, volume
FROM (
    SELECT *, sale_date IS NOT NULL AND sale_year IS NOT NULL AND sale_month IS NOT NULL
              AS has_date_key
    FROM sales_silver
)
