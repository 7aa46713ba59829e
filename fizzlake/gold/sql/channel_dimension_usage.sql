-- with: dim_channel, raw_to_product_star
SELECT channel_id, trade_chnl_desc, trade_group_desc, trade_type_desc, count(row_id) AS fact_rows,
       sum_to_cents(volume) AS total_volume
FROM dim_channel LEFT JOIN raw_to_product_star USING (channel_id) GROUP BY ALL
