-- with: judged_sales
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS source_rows
FROM (
    SELECT row_id, day AS sale_date, year_no AS sale_year, month_no AS sale_month,
           week_no AS sale_period,
           nullif(conformed(ce_brand_flvr), '') AS ce_brand_flvr,
           nullif(conformed(brand_nm), '') AS brand_nm,
           nullif(conformed(pkg_cat), '') AS pkg_cat,
           nullif(conformed(pkg_cat_desc), '') AS pkg_cat_desc,
           nullif(conformed(tsr_pckg_nm), '') AS tsr_pckg_nm,
           nullif(conformed(btlr_org_lvl_c_desc), '') AS btlr_org_lvl_c_desc,
           nullif(conformed(chnl_group), '') AS chnl_group,
           nullif(conformed(trade_chnl_desc), '') AS trade_chnl_desc,
           dollars AS volume
    FROM judged_sales
)
GROUP BY ALL
