-- Each silver row once for each of its three labels.
SELECT unnest(['brand', 'trade_group', 'region']) AS dim_name,
       unnest([brand_nm, trade_group_desc, btlr_org_lvl_c_desc]) AS label,
       in_utc(processed_timestamp) AS processed_at
FROM sales_silver
