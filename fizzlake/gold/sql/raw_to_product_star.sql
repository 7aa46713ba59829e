-- with: kept_sales, dim_channel
WITH firsts AS (
    SELECT row_id, trade_chnl_desc, dollars,
           min(row_id) OVER (PARTITION BY day, year_no, month_no, week_no) AS first_of_date,
           min(row_id) OVER (PARTITION BY ce_brand_flvr, brand_nm, pkg_cat, pkg_cat_desc,
                                          tsr_pckg_nm) AS first_of_product,
           min(row_id) OVER (PARTITION BY btlr_org_lvl_c_desc) AS first_of_location
    FROM kept_sales
)
SELECT row_id, dense_rank() OVER (ORDER BY first_of_date) - 1 AS date_id,
       dense_rank() OVER (ORDER BY first_of_product) - 1 AS product_id,
       dense_rank() OVER (ORDER BY first_of_location) - 1 AS location_id,
       (SELECT min(channel_id) FROM dim_channel c WHERE c.trade_chnl_desc = f.trade_chnl_desc)
           AS channel_id,
       dollars AS volume
FROM firsts f
