-- Silver sales with a finite volume, under the names that reports use.
SELECT *, btlr_org_lvl_c_desc AS region, trade_group_desc AS trade_group,
       date_trunc('month', sale_date)::DATE AS month_start
FROM sales_silver WHERE isfinite(volume)
