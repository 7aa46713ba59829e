SELECT row_number() OVER (
           ORDER BY sale_date NULLS FIRST, brand_nm NULLS FIRST, trade_group_desc NULLS FIRST,
                    btlr_org_lvl_c_desc NULLS FIRST, volume NULLS FIRST, sale_year NULLS FIRST,
                    sale_month NULLS FIRST
       ) - 1 AS sales_id,
       sale_date, brand_nm, trade_group_desc, btlr_org_lvl_c_desc, volume, sale_year, sale_month
FROM sales_silver
