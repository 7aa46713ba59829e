-- with: top_trade_groups_per_region, brand_sales_per_month, lowest_brand_per_region
SELECT question, region, trade_group, brand_nm, sale_year, sale_month, month_name, total_volume
FROM (
    SELECT 'top_trade_groups' AS question, * FROM top_trade_groups_per_region
    UNION ALL BY NAME SELECT 'brand_month' AS question, * FROM brand_sales_per_month
    UNION ALL BY NAME SELECT 'lowest_brand' AS question, * FROM lowest_brand_per_region
)
