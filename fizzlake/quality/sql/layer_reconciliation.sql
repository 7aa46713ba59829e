-- with: judged_sales, channel_lookup
SELECT btlr_org_lvl_c_desc AS region,
       CASE WHEN row_id <> kept_row_id THEN 'duplicate' WHEN NOT is_usable THEN 'rejected'
            WHEN trade_group_desc IS NULL THEN 'unmapped' ELSE 'reported' END AS outcome,
       count(*) AS row_count, sum_to_cents(dollars) AS total_volume
FROM judged_sales LEFT JOIN channel_lookup USING (trade_chnl_desc) GROUP BY region, outcome
