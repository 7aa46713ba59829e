-- with: kept_sales
SELECT ce_brand_flvr, brand_nm, count(DISTINCT [pkg_cat, pkg_cat_desc, tsr_pckg_nm]) AS fanout,
       count(*) AS true_rows, sum_to_cents(dollars) AS true_volume,
       true_rows * fanout AS inflated_rows, round(true_volume * fanout, 2) AS inflated_volume
FROM kept_sales GROUP BY ce_brand_flvr, brand_nm
