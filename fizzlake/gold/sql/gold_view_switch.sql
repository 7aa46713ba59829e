SELECT version, version = 2 AS is_current,
       unnest(['fact_sales', 'dim_time', 'dim_brand', 'dim_trade_group', 'dim_region'])
           AS table_name,
       unnest((
           SELECT [count(*), count(DISTINCT (sale_date, sale_year, sale_month)),
                   count(DISTINCT [brand_nm]), count(DISTINCT [trade_group_desc]),
                   count(DISTINCT [btlr_org_lvl_c_desc])]
           FROM sales_silver WHERE version = 2 OR in_utc(processed_timestamp) < '2024-01-01'
       )) AS row_count
FROM (VALUES (1), (2)) versions (version)
