SELECT sale_date, sale_year, sale_month, brand_nm, trade_group_desc, btlr_org_lvl_c_desc, volume,
       sale_date IS NULL OR sale_year IS NULL OR sale_month IS NULL OR brand_nm IS NULL
           OR trade_group_desc IS NULL OR btlr_org_lvl_c_desc IS NULL AS needs_null_member
FROM sales_silver
