-- The complete records of the landed channel files.
-- with: landed_values
SELECT *
FROM (SELECT * FROM landed_values WHERE table_name = 'channel_data')
PIVOT (max(text) FOR name IN ('trade_chnl_desc', 'trade_group_desc', 'trade_type_desc'))
WHERE COLUMNS(*) IS NOT NULL
