-- with: landed_channels, channel_lookup
SELECT trade_chnl_desc,
       coalesce(n.trade_group_desc, s.trade_group_desc) AS trade_group_desc,
       coalesce(n.trade_type_desc, s.trade_type_desc) AS trade_type_desc,
       CASE WHEN s.trade_group_desc IS NULL THEN 'inserted'
            WHEN n.trade_group_desc <> s.trade_group_desc OR n.trade_type_desc <> s.trade_type_desc
            THEN 'updated' ELSE 'unchanged' END AS change_type
FROM channel_lookup s
FULL JOIN (
    SELECT DISTINCT ON (trade_chnl_desc) * FROM landed_channels
    ORDER BY landed_at DESC, file_id DESC, trade_group_desc, trade_type_desc
) n USING (trade_chnl_desc)
