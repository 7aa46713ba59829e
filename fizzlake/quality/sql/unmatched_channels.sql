-- with: kept_sales, channel_lookup
SELECT trade_chnl_desc, count(*) AS row_count, sum_to_cents(dollars) AS total_volume,
       min(day) AS first_sale, max(day) AS last_sale
FROM kept_sales ANTI JOIN channel_lookup USING (trade_chnl_desc) GROUP BY trade_chnl_desc
