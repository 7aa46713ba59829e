-- with: kept_sales
WITH products AS (
    SELECT trade_chnl_desc, strftime(day, '%Y-%m') AS month_period, ce_brand_flvr, brand_nm,
           pkg_cat, pkg_cat_desc, tsr_pckg_nm, sum_to_cents(dollars) AS total_volume
    FROM kept_sales WHERE trade_chnl_desc IS NOT NULL GROUP BY ALL
)
SELECT trade_chnl_desc, month_period, side,
       (row_number() OVER (
           PARTITION BY trade_chnl_desc, month_period, side
           ORDER BY direction * total_volume, ce_brand_flvr NULLS FIRST, brand_nm,
                    pkg_cat NULLS FIRST, pkg_cat_desc NULLS FIRST, tsr_pckg_nm NULLS FIRST
       ))::INTEGER AS sales_rank,
       ce_brand_flvr, brand_nm, pkg_cat, pkg_cat_desc, tsr_pckg_nm, total_volume
FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction FROM products)
QUALIFY sales_rank <= 3
