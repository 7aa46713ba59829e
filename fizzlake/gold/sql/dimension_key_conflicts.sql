-- with: dim_product, dim_channel
SELECT *, count(*) AS member_count
FROM (
    SELECT 'date' AS dim_name, strftime(day, '%Y-%m-%d') AS key_1, NULL AS key_2
    FROM (SELECT DISTINCT day, year_no, month_no, week_no FROM kept_sales)
    UNION ALL
    SELECT 'product', ce_brand_flvr, brand_nm FROM dim_product
    UNION ALL
    SELECT 'channel', trade_chnl_desc, NULL FROM dim_channel
)
GROUP BY ALL HAVING count(*) > 1
