SELECT *, failing_rows = 0 AS passed, max(failing_rows) OVER () = 0 AS gate_passed
FROM (
    SELECT unnest(['IsComplete', 'IsComplete', 'IsComplete', 'ColumnDataType']) AS rule_type,
           unnest(['sale_date', 'brand_nm', 'trade_group_desc', 'volume']) AS column_name,
           count(*) AS total_rows,
           count(*) - unnest([count(sale_date), count(brand_nm), count(trade_group_desc),
                              count(*) FILTER (typeof(volume) = 'DOUBLE')]) AS failing_rows
    FROM sales_silver
)
