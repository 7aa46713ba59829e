-- with: judged_sales, channel_lookup
WITH sales AS (
    SELECT btlr_org_lvl_c_desc AS region, trade_group_desc AS trade_group, brand_nm,
           strftime(day, '%Y-%m') AS month_period, coalesce(dollars, 0) AS volume
    FROM judged_sales LEFT JOIN channel_lookup USING (trade_chnl_desc)
)
SELECT question, region, trade_group, brand_nm, month_period, total_volume FROM (
    SELECT 'top_trade_groups' AS question, region, trade_group, sum_to_cents(volume) AS total_volume
    FROM sales WHERE region IS NOT NULL AND trade_group IS NOT NULL GROUP BY region, trade_group
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_volume DESC, trade_group) <= 3
    UNION ALL BY NAME
    SELECT 'brand_month' AS question, brand_nm, month_period, sum_to_cents(volume) AS total_volume
    FROM sales WHERE brand_nm IS NOT NULL AND month_period IS NOT NULL
    GROUP BY brand_nm, month_period
    UNION ALL BY NAME
    SELECT 'lowest_brand' AS question, region, brand_nm, sum_to_cents(volume) AS total_volume
    FROM sales WHERE region IS NOT NULL AND brand_nm IS NOT NULL GROUP BY region, brand_nm
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_volume, brand_nm) = 1
)
