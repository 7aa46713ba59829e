-- with: kept_sales, channel_lookup
SELECT row_id, day AS sale_date, brand_nm, trade_group_desc, btlr_org_lvl_c_desc, dollars AS volume,
       year_no AS sale_year, month_no AS sale_month, day(day)::INTEGER AS sale_day
FROM kept_sales LEFT JOIN channel_lookup USING (trade_chnl_desc)
