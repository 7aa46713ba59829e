-- Each channel's first complete mapping.
SELECT DISTINCT ON (trade_chnl_desc) trade_chnl_desc, trade_group_desc, trade_type_desc
FROM channel_groups WHERE COLUMNS(*) IS NOT NULL ORDER BY line_no
