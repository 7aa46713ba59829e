-- with: kept_sales
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS location_id, btlr_org_lvl_c_desc,
       min(row_id) AS first_row_id
FROM kept_sales GROUP BY btlr_org_lvl_c_desc
