-- Raw sales with their parsed values, and whether cleaning would keep them.
SELECT *, as_date(sale_date) AS day, as_integer(sale_year) AS year_no,
       as_integer(sale_month) AS month_no, as_integer(sale_period) AS week_no,
       as_number(volume) AS dollars,
       min(row_id) OVER (
           PARTITION BY sale_date, sale_year, sale_month, sale_period, ce_brand_flvr, brand_nm,
               pkg_cat, pkg_cat_desc, tsr_pckg_nm, btlr_org_lvl_c_desc, chnl_group,
               trade_chnl_desc, volume
       ) AS kept_row_id,
       day IS NOT NULL AND dollars IS NOT NULL AND brand_nm IS NOT NULL
           AND btlr_org_lvl_c_desc IS NOT NULL AND chnl_group IS NOT NULL AS is_usable
FROM sales_bronze
