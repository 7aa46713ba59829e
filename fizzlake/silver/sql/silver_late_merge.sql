-- with: bronze_to_silver
WITH fates AS (
    SELECT sale_year, sale_month, volume, 'stored' AS fate FROM sales_silver
    UNION ALL
    SELECT sale_year, sale_month, volume,
           CASE WHEN EXISTS (
               SELECT 1 FROM sales_silver s
               WHERE s.sale_date = n.sale_date AND s.brand_nm = n.brand_nm AND s.volume = n.volume
                 AND s.btlr_org_lvl_c_desc = n.btlr_org_lvl_c_desc
                 AND s.trade_group_desc IS NOT DISTINCT FROM n.trade_group_desc
                 AND s.sale_year IS NOT DISTINCT FROM n.sale_year
                 AND s.sale_month IS NOT DISTINCT FROM n.sale_month
           ) THEN 'skipped' ELSE 'inserted' END
    FROM bronze_to_silver n
)
SELECT sale_year, sale_month, count(*) FILTER (fate = 'stored') AS stored_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       count(*) FILTER (fate = 'skipped') AS skipped_rows, sum_to_cents(kept) AS total_volume
FROM (SELECT *, CASE WHEN fate <> 'skipped' THEN volume END AS kept FROM fates)
GROUP BY sale_year, sale_month
