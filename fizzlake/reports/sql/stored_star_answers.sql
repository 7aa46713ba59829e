-- with: bronze_to_silver
WITH sales AS (
    SELECT *, btlr_org_lvl_c_desc AS region, trade_group_desc AS trade_group FROM bronze_to_silver
)
SELECT question, region, trade_group, brand_nm, sale_year, sale_month, total_volume FROM (
    SELECT 'top_trade_groups' AS question, region, trade_group, sum_to_cents(volume) AS total_volume
    FROM sales WHERE trade_group IS NOT NULL GROUP BY region, trade_group
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_volume DESC, trade_group) <= 3
    UNION ALL BY NAME
    SELECT 'brand_month' AS question, brand_nm, sale_year, sale_month,
           sum_to_cents(volume) AS total_volume
    FROM sales WHERE sale_year IS NOT NULL AND sale_month IS NOT NULL
    GROUP BY brand_nm, sale_year, sale_month
    UNION ALL BY NAME
    SELECT 'lowest_brand' AS question, region, brand_nm, sum_to_cents(volume) AS total_volume
    FROM sales GROUP BY region, brand_nm
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_volume, brand_nm) = 1
)
