-- The size of each table after a rebuild from bronze to gold.
-- with: bronze_to_silver
SELECT unnest(['silver', 'fact_sales', 'dim_time', 'dim_brand', 'dim_trade_group', 'dim_region'])
           AS table_name,
       unnest([count(*), count(*), count(DISTINCT (sale_date, sale_year, sale_month)),
               count(DISTINCT brand_nm), count(DISTINCT [trade_group_desc]),
               count(DISTINCT btlr_org_lvl_c_desc)]) AS row_count,
       unnest([sum_to_cents(volume), sum_to_cents(volume)]) AS total_volume
FROM bronze_to_silver
