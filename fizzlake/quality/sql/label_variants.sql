WITH spellings AS (
    SELECT column_name, raw_value, conformed(raw_value) AS conformed_value, count(*) AS row_count
    FROM sales_bronze
    UNPIVOT (raw_value FOR column_name IN (brand_nm, btlr_org_lvl_c_desc, trade_chnl_desc))
    GROUP BY ALL
)
SELECT *, first_value(raw_value) OVER (labels ORDER BY row_count DESC, raw_value) AS usual_value
FROM spellings WINDOW labels AS (PARTITION BY column_name, conformed_value)
QUALIFY count(*) OVER labels > 1
