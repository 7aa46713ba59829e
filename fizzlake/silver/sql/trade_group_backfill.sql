-- with: kept_sales, channel_lookup_upsert
SELECT row_id, s.trade_group_desc AS old_trade_group, n.trade_group_desc AS new_trade_group,
       dollars AS volume
FROM kept_sales
LEFT JOIN channel_lookup s USING (trade_chnl_desc)
LEFT JOIN channel_lookup_upsert n USING (trade_chnl_desc)
WHERE s.trade_group_desc IS DISTINCT FROM n.trade_group_desc
