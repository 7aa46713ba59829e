-- with: kept_sales, channel_lookup
WITH regions AS (
    SELECT btlr_org_lvl_c_desc, sum_to_cents(dollars) AS region_volume
    FROM kept_sales GROUP BY btlr_org_lvl_c_desc
)
SELECT btlr_org_lvl_c_desc AS region, trade_chnl_desc, trade_group_desc AS trade_group,
       trade_type_desc AS trade_type, count(*) AS row_count, sum_to_cents(dollars) AS total_volume,
       total_volume / nullif(region_volume, 0) AS region_share
FROM kept_sales JOIN regions USING (btlr_org_lvl_c_desc)
LEFT JOIN channel_lookup USING (trade_chnl_desc)
GROUP BY region, trade_chnl_desc, trade_group, trade_type, region_volume
