-- with: landed_channels
SELECT trade_chnl_desc, trade_group_desc, trade_type_desc, count(*) AS record_count,
       min(file_id) AS first_file_id
FROM landed_channels GROUP BY ALL
