SELECT row_number() OVER (ORDER BY min(line_no)) - 1 AS channel_id,
       trade_chnl_desc, trade_group_desc, trade_type_desc, min(line_no) AS first_line_no
FROM channel_groups WHERE COLUMNS(*) IS NOT NULL
GROUP BY trade_chnl_desc, trade_group_desc, trade_type_desc
