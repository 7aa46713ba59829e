-- with: kept_sales
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS product_id,
       ce_brand_flvr, brand_nm, pkg_cat, pkg_cat_desc, tsr_pckg_nm, min(row_id) AS first_row_id
FROM kept_sales GROUP BY ce_brand_flvr, brand_nm, pkg_cat, pkg_cat_desc, tsr_pckg_nm
